"""Column expressions shared by the jobs.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
the expressions run inside whole-stage code generation on the executors and
never call back into Python.
"""

from exposcope.functions.scoring import (
    SEVERITY_ORDER,
    band,
    is_alert,
    risk_score,
    severity,
    severity_rank,
)
from exposcope.functions.text import (
    PY_WHITESPACE,
    email_is_valid,
    html_escape,
    service_key,
    strip_ws,
)
from exposcope.functions.targets import target_kind

__all__ = [
    "SEVERITY_ORDER",
    "PY_WHITESPACE",
    "band",
    "email_is_valid",
    "html_escape",
    "is_alert",
    "risk_score",
    "service_key",
    "severity",
    "severity_rank",
    "strip_ws",
    "target_kind",
]
