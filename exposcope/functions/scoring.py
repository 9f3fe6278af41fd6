"""Risk scoring, severity labels and colour bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity levels, worst first.
SEVERITY_ORDER = ["Critical", "High", "Medium", "Low", "Informational"]

# Labels that raise an alert.
ALERT_LEVELS = ["High", "Critical"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def risk_score(bonus: Column | str, malicious_reports: Column | str) -> Column:
    """``min(10, 1 + bonus + malicious_reports)`` as an int.

    ``least`` skips NULLs, so a missing count is taken as 0 first; otherwise an
    unmatched row would silently score 10.
    """
    total = F.lit(1) + F.coalesce(_c(bonus), F.lit(0)) + F.coalesce(_c(malicious_reports), F.lit(0))
    return F.least(F.lit(10), total).cast("int")


def severity(score: Column | str) -> Column:
    """Severity label of a risk score: 9+ Critical, 7+ High, 4+ Medium, 1+ Low, else Informational."""
    s = _c(score)
    return (
        F.when(s >= 9, "Critical")
        .when(s >= 7, "High")
        .when(s >= 4, "Medium")
        .when(s >= 1, "Low")
        .otherwise("Informational")
    )


def band(score: Column | str) -> Column:
    """Four-level colour band: 9+ Critical, 7+ High, 4+ Medium, otherwise Low (0 is Low)."""
    s = _c(score)
    return F.when(s >= 9, "Critical").when(s >= 7, "High").when(s >= 4, "Medium").otherwise("Low")


def severity_rank(label: Column | str) -> Column:
    """1 for Critical through 5 for Informational; 0 for any other label."""
    levels = F.array(*[F.lit(x) for x in SEVERITY_ORDER])
    return F.array_position(levels, _c(label)).cast("int")


def is_alert(label: Column | str) -> Column:
    """True when the stored label is exactly High or Critical.

    A NULL label gives NULL, which filters and conditional counts treat as
    false. Left bare (no ``coalesce``) so that a filter on it reaches the
    Parquet scan as ``In(severity, ...)``.
    """
    return _c(label).isin(*ALERT_LEVELS)
