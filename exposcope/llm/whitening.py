"""Whitening of embeddings: turn and scale them so that their dimensions are uncorrelated and equally wide.

The centred rows become a distributed block matrix. Its transpose times itself
gives the scatter matrix, whose few eigenvectors are found locally; the block
matrix times the scaled eigenvectors gives the whitened rows.

Entries are taken as whole numbers, ``floor(64 * entry) + 1,000,000``, so sums
and deviations are exact. A component may point either way, alike in all rows.

Defined results: a vector that is null, empty, or holds nulls, NaNs or
infinities is left out, and so is one whose length is not the most frequent
(of equally frequent ones, the greatest); repeated rows count and return each;
directions in which the rows don't differ have no component, so a table of
equal vectors gives no rows, and neither does an empty one. Other columns are
not read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix, RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposcope.session import new_work_dir

SCALE, OFFSET = 64, 1_000_000
# Rows in one block: 2 MB at 64 dimensions. The driver sees a pair of numbers for each block, never its rows.
BLOCK_ROWS = 4096
# Pairs of blocks that one task multiplies and sums.
BLOCKS_PER_TASK = 8
# Eigenvalues below this share of the greatest are rounding errors of zero.
LEAST_SHARE = 1e-12


@dataclass
class Whitened:
    """A row for each vector, and what holds for all of them."""

    rows: DataFrame  # vec_id, deviation decimal(38,0), whitened array<double>
    n: int
    explained: list[float]  # each component's share of the variance
    identity_error: float  # how far the covariance of the whitened rows is from the identity, at most


def usable_entry(entry: Column) -> Column:
    return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))


def whole_numbers(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Usable vectors as ``vec_id`` and whole numbers ``x``, and how many each has."""
    usable = vectors.filter((F.size(column) > 0) & F.forall(column, usable_entry))
    lengths = usable.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).limit(1)
    d = next((row.d for row in lengths.collect()), 0)
    x = F.transform(column, lambda entry: F.floor(SCALE * entry.cast("double")) + OFFSET)
    return usable.filter(F.size(column) == d).select("vec_id", x.alias("x")), d


def numbered(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, stored with an ``index`` that counts from 0 without gaps."""
    # Task and place in the task, as Spark numbers them; the small table of tasks turns them into one count.
    rows.withColumn("spot", F.monotonically_increasing_id()).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder).withColumn("task", F.shiftright("spot", 33))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.col("spot").bitwiseAND((1 << 33) - 1)
    return stored.join(F.broadcast(tasks), "task").select("vec_id", "x", (F.col("first") + place).alias("index"))


def scatter(centred: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix, summed over its blocks in many tasks."""
    left, right = (m._java_matrix_wrapper._java_model for m in (centred.transpose(), centred))
    # Without a number of splits, which Python's method lacks, one task would get all blocks.
    product = left.multiply(right, -(-centred.numRowBlocks // BLOCKS_PER_TASK))
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def exact_deviation(n: int, sums: list[int]) -> Column:
    """The sum over dimensions of ``(n * x - sum) ** 2``."""
    differences = F.zip_with("x", F.array(*map(F.lit, sums)), lambda x, s: (n * x - s).cast("decimal(19,0)"))
    zero = F.lit(0).cast("decimal(38,0)")
    return F.aggregate(differences, zero, lambda total, c: (total + c * c).cast("decimal(38,0)"))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitened:
    """Whiten the vectors in ``column``, keeping the ``components`` widest directions."""
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "whitening")
    usable, d = whole_numbers(vectors, column)
    rows = numbered(usable, f"{folder}/numbers")
    n, *sums = rows.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(d)]).first()
    facts = rows.select("index", "vec_id", exact_deviation(n, sums).alias("deviation"))
    none = facts.select("vec_id", "deviation", F.array().cast("array<double>").alias("whitened")).limit(0)
    nothing = Whitened(none, n, [], 0.0)
    if n < 2:
        return nothing

    means = F.array(*[F.lit(s / n) for s in sums])
    centre = F.zip_with("x", means, lambda x, mean: x - mean)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centre).alias("row")), "row")
    centred = IndexedRowMatrix(indexed, n, d).toBlockMatrix(BLOCK_ROWS, d)
    covariance = scatter(centred) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    widest = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * values.max()]
    if not widest:
        return nothing
    scaled = directions[:, widest] / np.sqrt(values[widest])

    k = len(widest)
    factor = DenseMatrix(d, k, scaled.ravel(order="F"))
    projected = centred.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), factor)], 1), d, k))
    whitened = spark.createDataFrame(
        projected.blocks.flatMap(lambda block: enumerate(block[1].toArray().tolist(), BLOCK_ROWS * block[0][0])),
        "index long, whitened array<double>",
        verifySchema=False,
    )
    facts.join(whitened, "index").drop("index").write.parquet(f"{folder}/whitened")
    result = spark.read.parquet(f"{folder}/whitened")

    kept = MLUtils.convertVectorColumnsFromML(result.select(array_to_vector("whitened").alias("row")), "row")
    # MLlib divides by n - 1.
    measured = RowMatrix(kept, n, k).computeCovariance().toArray() * (n - 1) / n
    error = float(np.abs(measured - np.eye(k)).max())
    return Whitened(result, n, [float(values[i] / np.trace(covariance)) for i in widest], error)
