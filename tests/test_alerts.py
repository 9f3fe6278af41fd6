"""Alert outbox messages against a plain-Python reading of the rules."""

from __future__ import annotations

import html
import re

from exposcope.operators.alerts import MESSAGE_ROW_CAP, alert_outbox
from exposcope.sources.tables import Tables
from tests.conftest import same_rows

ADDRESS = re.compile(r"[^@\s]+@[^@\s]+\.[^@\s]+")


def valid(address):
    return address is not None and ADDRESS.fullmatch(address.strip()) is not None


def test_outbox_matches_python(spark, data_dir):
    t = Tables(spark, data_dir)
    runs = {r.session_id: r.started_at for r in t.scan_runs.collect()}
    alerts = {}
    top = {}
    for r in t.scan_records.select("record_id", "session_id", "ip", "vulnerability", "severity", "risk_score").collect():
        top[r.session_id] = max(top.get(r.session_id, r.risk_score), r.risk_score)
        if r.severity in ("High", "Critical"):
            alerts.setdefault(r.session_id, []).append(r)
    contacts = [c for c in t.mail_contacts.collect() if c.active]
    senders = sorted((c for c in contacts if c.role == "sender"), key=lambda c: c.contact_id)
    sender = senders[0].address if senders else None
    recipients = [c for c in contacts if c.role == "recipient"]
    expected = []
    for sid, rows in alerts.items():
        if sid not in runs:
            continue
        for c in recipients:
            status = "Ready" if valid(sender) and valid(c.address) else "Invalid email"
            expected.append((sid, c.contact_id, sender, c.address, len(rows), f"Scan alert - {len(rows)} findings", status))
    got = alert_outbox(t.scan_runs, t.scan_records, t.mail_contacts).collect()
    assert same_rows([tuple(r)[:7] for r in got], expected)
    for m in got:
        rows = sorted(alerts[m.session_id], key=lambda r: r.record_id)[:MESSAGE_ROW_CAP]
        assert f"Critical: {m.alerts}." in m.html
        assert f"scores {int(top[m.session_id])} out of 10" in m.html
        assert runs[m.session_id].strftime("%Y-%m-%d %H:%M:%S") in m.html
        for r in rows:
            cells = "".join(f"<td>{html.escape(v or '', quote=True)}</td>" for v in (r.ip, r.vulnerability, r.severity))
            assert f"<tr>{cells}</tr>" in m.html
        assert m.html.count("<tr>") == len(rows) + 1
