"""Arrow access to whole texts, shared by the jobs that read every document.

Texts travel as UTF-8 bytes and are split with ``bytes.lower`` and
``bytes.split``, which touch ASCII letters and ASCII white space only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Rows handled at once inside a task: bounds memory where texts are long.
SLICE_ROWS = 256


def utf8(column: str = "text"):
    """The column's UTF-8 bytes; a null text is empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_slices(
    df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, object]], keep: Sequence[str], added: str
) -> DataFrame:
    """The ``keep`` columns of each row plus the ``added`` ones (a DDL string) that ``compute`` returns by name."""
    fields = [f"`{n}` {df.schema[n].dataType.simpleString()}" for n in keep]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            new = compute(part)
            columns = {n: part.column(part.schema.get_field_index(n)) for n in keep}
            columns |= {n: v if isinstance(v, pa.Array) else pa.array(v) for n, v in new.items()}
            yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, ", ".join([*fields, added]))


# A filter of this many bits is one row per 64 of them, which bounds what is broadcast.
FILTER_BITS = 1 << 22


def likely_in(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be in ``wanted``: all that are, and few others.

    The hashes of the wanted keys are set in a bitmap of FILTER_BITS that every
    task gets, so a following join shuffles little else. Null keys stay out.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    spot = [F.floor(bit / 64).cast("int").alias("_word"), (bit % 64).cast("int").alias("_bit")]
    words = wanted.select(*spot).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    rows = df.select("*", *spot).join(F.broadcast(words), "_word")
    return rows.filter(F.expr("shiftright(_bits, _bit) & 1L = 1L")).select(*df.columns)


def draw_rows(df: DataFrame, rows: int) -> list[Row]:
    """About ``rows`` rows of ``df``, drawn by a hash of all columns: the same ones in every run.

    Counting first tells how small a hash must be, so no task sends rows that aren't used.
    """
    share = rows / max(df.count(), rows)
    drawn = df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(1 << 40)) < F.lit(int(share * (1 << 40))))
    # Copies of one row are drawn together, so there may be more.
    return drawn.limit(2 * rows).collect()
