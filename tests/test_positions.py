"""Block-wise positions equal row_number over the same order, whatever the block size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from exposcope.operators.positions import last_known, positions, ranks


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = [(i * 3 + rng.randint(0, 2), rng.choice([1, 2, 3, None]), float(rng.randint(0, 10))) for i in range(500)]
    # One group holds most rows, as a hot session would.
    data += [(10_000 + i, 9, float(rng.randint(0, 3))) for i in range(700)]
    return spark.createDataFrame(data, "id bigint, grp int, score double")


@pytest.mark.parametrize("block_rows", [1, 7, 64, 1 << 20])
@pytest.mark.parametrize("ascending", [True, False])
def test_matches_row_number(spark, rows, block_rows, ascending):
    got = positions(rows, ["grp"], [("score", False)], "id", id_ascending=ascending, block_rows=block_rows)
    id_order = F.col("id").asc() if ascending else F.col("id").desc()
    w = Window.partitionBy("grp").orderBy(F.col("score").desc_nulls_last(), id_order)
    expected = rows.withColumn("rank", F.row_number().over(w).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.mark.parametrize("block_rows", [5, 1 << 20])
def test_global_positions(spark, rows, block_rows):
    got = positions(rows, [], [], "id", id_ascending=False, block_rows=block_rows, name="pos")
    expected = rows.withColumn("pos", F.row_number().over(Window.orderBy(F.col("id").desc())).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.fixture
def many_pieces(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield 7
    for name, value in before.items():
        spark.conf.set(name, value)


def test_ranks_split_a_large_group(rows, many_pieces):
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = ranks(rows, ["grp"], order)
    expected = rows.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert len(got.inputFiles()) == many_pieces and ranks(rows.limit(0), ["grp"], order).count() == 0


def test_last_known_values_reach_over_pieces(rows, many_pieces):
    # One value in a hundred is known, so most are carried over from an earlier piece.
    sparse = rows.withColumn("seen", F.when(F.col("id") % 100 == 7, F.struct("id", "score")))
    whole = Window.partitionBy("grp").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    expected = sparse.withColumn("seen", F.last("seen", ignorenulls=True).over(whole)).collect()
    got = last_known(sparse, ["grp"], [F.col("id").asc()], "seen")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected), key=str)
