"""Alert digests, printable report lines and the alert outbox.

Nothing is sent or rendered here: the jobs produce tables (one digest row per
session, report lines, one message row per session and recipient) that a
mailer or report writer can consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposcope.functions import email_is_valid, html_escape, is_alert
from exposcope.operators.positions import positions

# Rows listed in one alert message; :func:`alert_lines` holds all of them.
MESSAGE_ROW_CAP = 50


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def alert_digest(findings: DataFrame) -> DataFrame:
    """One row per session with High or Critical findings.

    ``alerts`` and ``critical_ct`` count rows by stored label; ``hosts`` lists
    the distinct alerting ips sorted by code point; ``max_risk`` is the
    highest risk over all the session's rows. Distinct ips are reduced
    map-side (``collect_set``), so a session with many findings per host
    ships one entry per host.
    """
    alert = is_alert("severity")
    agg = findings.groupBy("session_id").agg(
        _count_if(alert).alias("alerts"),
        _count_if(F.col("severity") == "Critical").alias("critical_ct"),
        F.collect_set(F.when(alert, F.col("ip"))).alias("_hosts"),
        F.max("risk_score").cast("int").alias("max_risk"),
    )
    return agg.filter(F.col("alerts") > 0).select(
        "session_id",
        "alerts",
        "critical_ct",
        F.when(F.col("critical_ct") > 0, F.lit("Critical")).otherwise(F.lit("High")).alias("max_severity"),
        F.array_join(F.array_sort("_hosts"), ", ").alias("hosts"),
        "max_risk",
    )


ALERT_DIGEST_SQL = """
SELECT session_id,
       count(*) FILTER (WHERE severity IN ('High','Critical'))::BIGINT AS alerts,
       count(*) FILTER (WHERE severity = 'Critical')::BIGINT AS critical_ct,
       CASE WHEN count(*) FILTER (WHERE severity = 'Critical') > 0 THEN 'Critical' ELSE 'High' END AS max_severity,
       array_to_string(list_sort(list_distinct(list(ip) FILTER (WHERE severity IN ('High','Critical')))), ', ')
         AS hosts,
       CAST(max(risk_score) AS INTEGER) AS max_risk
FROM scan_records GROUP BY session_id
HAVING count(*) FILTER (WHERE severity IN ('High','Critical')) > 0
"""


def report_rows(runs: DataFrame, records: DataFrame, fallback_rows: int = 5) -> DataFrame:
    """Lines of each session's printable report.

    A session's lines are its alert rows in record order, or its first
    ``fallback_rows`` rows when it has no alerts. Text is cut to 20, 20 and
    10 characters for ip, vulnerability and severity.
    """
    cols = records.select("record_id", "session_id", "ip", "vulnerability", "severity", "risk_score")
    known = cols.join(runs.select("session_id"), "session_id", "left_semi")
    stats = known.groupBy("session_id").agg(
        _count_if(is_alert("severity")).alias("_alerts"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("risk_score").cast("int").alias("max_risk"),
    )
    alert_lines = positions(known.filter(is_alert("severity")), ["session_id"], [], "record_id", name="line")
    quiet = known.join(stats.filter(F.col("_alerts") == 0).select("session_id"), "session_id", "left_semi")
    # row_number() <= k is planned as a per-task top-k before the shuffle.
    first = Window.partitionBy("session_id").orderBy("record_id")
    fallback = quiet.withColumn("line", F.row_number().over(first).cast("long")).filter(
        F.col("line") <= fallback_rows
    )
    lines = alert_lines.unionByName(fallback)
    scan_time = runs.select("session_id", F.substring(F.col("started_at").cast("string"), 1, 19).alias("scan_time"))
    out = lines.join(stats, "session_id").join(scan_time, "session_id")
    return out.select(
        "session_id",
        F.col("line").cast("int").alias("line"),
        "record_id",
        F.substring("ip", 1, 20).alias("ip"),
        F.substring("vulnerability", 1, 20).alias("vulnerability"),
        F.substring("severity", 1, 10).alias("severity"),
        F.when(F.col("_alerts") > 0, F.col("_alerts"))
        .otherwise(F.least(F.col("_rows"), F.lit(fallback_rows)))
        .cast("long")
        .alias("lines"),
        "scan_time",
        "max_risk",
    )


REPORT_ROWS_SQL = """
WITH k AS (SELECT c.*, strftime(r.started_at, '%Y-%m-%d %H:%M:%S') AS scan_time
           FROM scan_records c JOIN scan_runs r USING (session_id)),
st AS (SELECT session_id, count(*) FILTER (WHERE severity IN ('High','Critical')) AS alerts, count(*) AS n,
              CAST(max(risk_score) AS INTEGER) AS max_risk FROM k GROUP BY session_id),
l AS (
  SELECT k.*, row_number() OVER (PARTITION BY k.session_id ORDER BY record_id) AS line FROM k JOIN st USING (session_id)
  WHERE (st.alerts > 0 AND k.severity IN ('High','Critical')) OR st.alerts = 0)
SELECT l.session_id, CAST(l.line AS INTEGER) AS line, l.record_id, substr(l.ip, 1, 20) AS ip,
       substr(l.vulnerability, 1, 20) AS vulnerability, substr(l.severity, 1, 10) AS severity,
       CAST(CASE WHEN st.alerts > 0 THEN st.alerts ELSE least(st.n, 5) END AS BIGINT) AS lines,
       l.scan_time, st.max_risk
FROM l JOIN st USING (session_id) WHERE st.alerts > 0 OR l.line <= 5
"""


def _cell(value) -> F.Column:
    return F.concat(F.lit("<td>"), F.coalesce(html_escape(value), F.lit("")), F.lit("</td>"))


def _addressees(contacts: DataFrame) -> DataFrame:
    """``contact_id, recipient, sender``: each active recipient row with the active sender of the smallest id."""
    active = contacts.filter("active")
    sender = active.filter("role = 'sender'").agg(F.min_by("address", "contact_id").alias("sender"))
    recipients = active.filter("role = 'recipient'").select("contact_id", F.col("address").alias("recipient"))
    # The sender is one row, null if there is none.
    return recipients.crossJoin(sender)


def alert_lines(findings: DataFrame) -> DataFrame:
    """Every alert row, numbered by ``line`` within its session in arrival order."""
    rows = findings.filter(is_alert("severity")).select("session_id", "record_id", "ip", "vulnerability", "severity")
    return positions(rows, ["session_id"], [], "record_id", name="line")


def alert_outbox(
    runs: DataFrame, findings: DataFrame, contacts: DataFrame, row_cap: int = MESSAGE_ROW_CAP
) -> DataFrame:
    """One message row per alerting session and active recipient.

    ``status`` is ``Invalid email`` when the sender or the recipient address
    fails the address check, else ``Ready``. The HTML body states the alert
    count, the highest risk out of 10 and the scan time, and lists at most
    ``row_cap`` alert rows in arrival order, values escaped. The rows are
    capped per session before they are collected into the body.
    """
    digest = alert_digest(findings).join(runs.select("session_id", "started_at"), "session_id", "inner")

    alert_rows = findings.filter(is_alert("severity")).select("session_id", "record_id", "ip", "vulnerability", "severity")
    first = Window.partitionBy("session_id").orderBy("record_id")
    capped = alert_rows.withColumn("_i", F.row_number().over(first)).filter(F.col("_i") <= row_cap)
    table = capped.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("record_id", "ip", "vulnerability", "severity"))).alias("_rows")
    )
    table = table.select(
        "session_id",
        F.array_join(
            F.transform(
                "_rows",
                lambda r: F.concat(
                    F.lit("<tr>"), _cell(r["ip"]), _cell(r["vulnerability"]), _cell(r["severity"]), F.lit("</tr>")
                ),
            ),
            "",
        ).alias("_table"),
        F.size("_rows").alias("_listed"),
    )
    body = digest.join(table, "session_id", "left").select(
        "session_id",
        "alerts",
        F.concat(
            F.lit("<html><body><h1>Hosts need attention</h1><p>Findings that are High or Critical: "),
            F.col("alerts").cast("string"),
            F.lit(". The most serious one scores "),
            F.col("max_risk").cast("string"),
            F.lit(" out of 10. The scan began at "),
            F.substring(F.col("started_at").cast("string"), 1, 19),
            F.lit(".</p>"),
            F.when(
                F.col("alerts") > F.col("_listed"),
                F.concat(
                    F.lit("<p>First "), F.col("_listed").cast("string"), F.lit(" listed; the alert lines hold all.</p>")
                ),
            ).otherwise(F.lit("")),
            F.lit("<table><thead><tr><th>Host</th><th>What was found</th><th>Level</th></tr></thead>"),
            F.coalesce(F.col("_table"), F.lit("")),
            F.lit("</table></body></html>"),
        ).alias("html"),
    )

    # Every alerting session is announced to every recipient.
    messages = body.crossJoin(_addressees(contacts)).select(
        "session_id",
        "contact_id",
        "sender",
        "recipient",
        "alerts",
        F.concat(F.lit("Scan alert - "), F.col("alerts").cast("string"), F.lit(" findings")).alias("subject"),
        F.when(email_is_valid(F.col("sender")) & email_is_valid(F.col("recipient")), F.lit("Ready"))
        .otherwise(F.lit("Invalid email"))
        .alias("status"),
        "html",
    )
    return messages


def write_outbox(messages: DataFrame, lines: DataFrame, path: str) -> None:
    """Store ``messages`` partitioned by status, and the alert ``lines`` they are about beside them.

    A mailer sends the ``Ready`` folder and leaves ``Invalid email`` for review.
    """
    lines.write.mode("errorifexists").parquet(f"{path}/lines")
    messages.write.mode("errorifexists").partitionBy("status").parquet(f"{path}/messages")
