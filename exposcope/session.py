"""Session helpers: recommended settings, the shared work folder, size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for. AQE re-plans joins and splits skewed
# partitions at run time; zone-less timestamps are kept as written.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Largest row count a lookup table may have to be shipped to every executor.
BROADCAST_MAX_ROWS = 100_000

# Folders of a table partitioned by session. Stored tables keep theirs, so a change needs them written anew.
SESSION_GROUPS = 64


def build_session(master: str = "local[*]", app_name: str = "exposcope", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system. Only
    a local-mode session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="exposcope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work root for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven to hold at most ``max_rows`` rows.

    Counting a limited scan costs one small job; a larger table is left to
    the planner (sort-merge or AQE's runtime choice).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread the rows of ``df`` over at least ``min_partitions`` tasks before CPU-heavy work.

    Only an input that arrives in fewer partitions than the session can run
    at once (a single large file, one row group) is redistributed; a large
    input already split into many partitions is passed through untouched, so
    no shuffle is added where the scan already gives parallelism.
    """
    if df.isStreaming:
        # A stream's partitions come from its source; the rows are left as they arrive.
        return df
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def session_group(session_id: str = "session_id") -> Column:
    """The folder of a session's rows in a table partitioned by session; null for rows without a session.

    Sessions share SESSION_GROUPS folders: one for each would cost more time than its few rows.
    """
    group = F.pmod(F.xxhash64(session_id), F.lit(SESSION_GROUPS)).cast("int")
    return F.when(F.col(session_id).isNotNull(), group)
