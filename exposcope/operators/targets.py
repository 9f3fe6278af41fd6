"""Target requests: splitting free text into targets, validating and resolving them.

All three are narrow transformations of one request row: the target list is
split, stripped, validated and filtered inside the row with higher-order
array functions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.functions import strip_ws, target_kind

# Targets used when a request holds no valid target.
DEFAULT_TARGETS = ["10.250.0.0/24"]

# Items are separated by commas and line breaks (\r\n, \n or a lone \r).
SEPARATORS = r",|\r\n|\n|\r"


def target_items(raw: Column | str) -> Column:
    """The kept items of a raw target list: split, stripped, blanks dropped; NULL gives []."""
    r = F.col(raw) if isinstance(raw, str) else raw
    items = F.transform(F.split(F.coalesce(r, F.lit("")), SEPARATORS), lambda x: strip_ws(x))
    return F.filter(items, lambda x: x != "")


def target_split(requests: DataFrame) -> DataFrame:
    """One row per kept item: ``request_id, pos, target``."""
    return requests.select("request_id", F.posexplode(target_items("raw")).alias("pos", "target"))


def target_validate(requests: DataFrame) -> DataFrame:
    """Each split target with its ``kind`` and ``is_valid``."""
    kinds = target_split(requests).withColumn("kind", target_kind("target"))
    return kinds.withColumn("is_valid", F.col("kind") != "invalid")


def target_resolve(requests: DataFrame, default_targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Per request: the valid targets in order, or the default list when none is valid; and the rejected ones."""
    items = target_items("raw")
    with_items = requests.select("request_id", items.alias("_items"))
    valid = F.filter("_items", lambda x: target_kind(x) != "invalid")
    rejected = F.filter("_items", lambda x: target_kind(x) == "invalid")
    default = F.array(*[F.lit(t) for t in default_targets]).cast("array<string>")
    out = with_items.select("request_id", valid.alias("_valid"), rejected.alias("rejected"))
    return out.select(
        "request_id",
        F.when(F.size("_valid") > 0, F.col("_valid")).otherwise(default).alias("active"),
        "rejected",
        (F.size("_valid") == 0).alias("used_default"),
    )
