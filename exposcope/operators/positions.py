"""Row positions (1-based ranks) that stay parallel when one group is huge.

A plain ``row_number()`` over ``Window.partitionBy(session)`` sorts a whole
session in one task; a global ``orderBy`` position without ``partitionBy``
runs in a single task. Both break when one session holds a large share of the
data. ``positions`` instead splits every group into blocks of at most
``block_rows`` consecutive ids, numbers rows inside each block, and adds the
number of rows in all earlier blocks, taken from a small table of block
counts. Every task then handles at most ``block_rows`` rows.

The order must end in a unique integer id (``record_id``, ``object_seq``),
which makes the position deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposcope.session import new_work_dir

DEFAULT_BLOCK_ROWS = 1 << 20


def _sorted(name: str, ascending: bool) -> Column:
    c = F.col(name)
    return c.asc_nulls_first() if ascending else c.desc_nulls_last()


def positions(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[tuple[str, bool]],
    id_col: str,
    id_ascending: bool = True,
    name: str = "rank",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``partition_by``.

    Rows are ordered by ``order_by`` (column, ascending) and then by the
    integer ``id_col``, then by ``then_by`` (ascending) when ``id_col`` alone
    is not unique. The result equals
    ``row_number().over(Window.partitionBy(*partition_by).orderBy(...))``.
    A block then holds the rows of at most ``block_rows`` id values.
    """
    part = list(partition_by)
    lead = [c for c, _ in order_by]
    keys = part + lead + ["_blk"]
    blocked = df.withColumn("_blk", F.floor(F.col(id_col) / F.lit(block_rows)))

    counts = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))
    ).orderBy(*[_sorted(c, a) for c, a in order_by], _sorted("_blk", id_ascending))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")

    inside = Window.partitionBy(*keys).orderBy(_sorted(id_col, id_ascending), *[_sorted(c, True) for c in then_by])
    numbered = blocked.withColumn("_local", F.row_number().over(inside))
    cond = [numbered[k].eqNullSafe(offsets[k]) for k in keys]
    joined = numbered.join(offsets, cond, "inner")
    out = joined.select(
        *[numbered[c] for c in df.columns],
        (offsets["_off"] + numbered["_local"]).cast("long").alias(name),
    )
    return out


def _pieces(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The rows sorted over all tasks and written once, with ``_spot`` and ``_piece``.

    A group of any size is split into pieces of neighbours, at most one a task;
    ``_spot`` grows along the whole order.
    """
    path = new_work_dir(df.sparkSession, "sorted")
    order = [*map(F.col, partition_by), *order_by]
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Spark numbers rows by task (upper bits) and place in the task.
    placed.withColumn("_spot", F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path).withColumn("_piece", F.shiftright("_spot", 33))


def _join_pieces(rows: DataFrame, pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add what is known of each piece to its rows; keys may be null."""
    renamed = pieces.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    return rows.join(renamed, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])


def ranks(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``partition_by``, for any order without ties.

    No task sorts a whole group: a row's position is its place in its piece of
    the group plus the rows in the group's earlier pieces.
    """
    rows, keys = _pieces(df, partition_by, order_by), [*partition_by, "_piece"]
    counted = rows.groupBy(*keys).agg(F.min("_spot").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*partition_by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    starts = counted.select(*keys, (before + 1 - F.col("_first")).alias("_shift"))
    return _join_pieces(rows, starts, keys).select(*df.columns, (F.col("_spot") + F.col("_shift")).alias(name))


def last_known(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], value: str) -> DataFrame:
    """Fill each NULL in ``value`` with the last value before it in its group, if there is one.

    As in :func:`ranks`, large groups are split: values are carried on inside
    each piece, and from piece to piece by a table of their last values.
    """
    rows, keys = _pieces(df, partition_by, order_by), [*partition_by, "_piece"]
    lasts = rows.groupBy(*keys).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_spot"))).alias("_last"))
    earlier = Window.partitionBy(*partition_by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*keys, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy(*keys).orderBy("_spot").rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    filled = _join_pieces(inside, carried, keys).withColumn(value, F.coalesce(value, "_carried"))
    return filled.select(*df.columns)
