"""Shape rules for scan targets.

Rules, first match wins (ASCII digits and letters only, case-insensitive):

1. four dot-separated groups of 1-3 digits, ``/`` and 1-2 digits: ``cidr``,
   with no range check;
2. four dot-separated groups of 1-3 digits: ``ipv4`` if every group is at
   most 255 (leading zeros allowed), else ``invalid``;
3. a first label of 1-63 letters, digits or inner hyphens, followed by one
   or more dot-separated labels of two or more letters: ``hostname``;
4. anything else: ``invalid``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target shapes: CIDR block, dotted quad, and a host name whose labels after
# the first are letters only.
CIDR_PATTERN = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}/[0-9]{1,2}$"
IPV4_PATTERN = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"
HOSTNAME_PATTERN = r"^[a-zA-Z0-9]([a-zA-Z0-9\-]{0,61}[a-zA-Z0-9])?(\.[a-zA-Z]{2,})+$"


def target_kind(target: Column | str) -> Column:
    """Kind of a target string: ``cidr``, ``ipv4``, ``hostname`` or ``invalid``.

    A NULL target is ``invalid``. Works on plain columns and on lambda
    variables inside ``transform``/``filter``.
    """
    t = F.col(target) if isinstance(target, str) else target
    octets_ok = F.forall(F.split(t, r"\."), lambda g: g.cast("int") <= 255)
    return (
        F.when(t.rlike(CIDR_PATTERN), F.lit("cidr"))
        .when(t.rlike(IPV4_PATTERN), F.when(octets_ok, F.lit("ipv4")).otherwise(F.lit("invalid")))
        .when(t.rlike(HOSTNAME_PATTERN), F.lit("hostname"))
        .otherwise(F.lit("invalid"))
    )
