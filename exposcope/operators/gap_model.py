"""Filling reputation gaps: predict how likely a host is to be reported malicious.

Hosts whose lookups succeeded teach a logistic regression (Spark MLlib,
trained with distributed gradient steps) which exposure patterns go with
malicious reports; the model then scores the hosts whose lookup failed or
never happened. Features come from the stored findings only, never from
reputation columns, since those are exactly what the scored hosts lack:

* volume: findings, distinct ports, sessions (log-scaled);
* service mix: the share of the host's findings under each catalog rule;
* exposure: highest and mean CVSS and highest bonus of its services under the current catalog;
* neighbourhood: the malicious share among the other looked-up hosts of its /24 network.

All feature work is one aggregation per host plus a pivot over the fixed
list of catalog keys; nothing is collected except that list and the model's
coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcope.operators.rules import with_catalog_rule

# Largest catalog whose keys become feature columns.
MAX_CATALOG_KEYS = 1_000

SEED = 20260101


def host_features(records: DataFrame, catalog: DataFrame) -> tuple[DataFrame, list[str]]:
    """One feature row per ip of the history (``unknown`` left out) and the feature column names."""
    keys = [r.service_key for r in catalog.select("service_key").distinct().limit(MAX_CATALOG_KEYS + 1).collect()]
    if len(keys) > MAX_CATALOG_KEYS:
        raise ValueError(f"catalog has more than {MAX_CATALOG_KEYS} keys")
    keys = sorted(keys)
    keyed = with_catalog_rule(
        records.filter(F.col("ip") != "unknown").select("ip", "session_id", "port", "service"), catalog
    )
    base = keyed.groupBy("ip").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("port").alias("_ports"),
        F.count_distinct("session_id").alias("_sessions"),
        F.max("cvss").alias("max_cvss"),
        F.avg("cvss").alias("mean_cvss"),
        F.max("bonus").alias("max_bonus"),
    )
    mix = keyed.groupBy("ip").pivot("service_key", keys).agg(F.count(F.lit(1)))
    mix_cols = [f"mix_{k}" for k in keys]
    mix = mix.select("ip", *[F.coalesce(F.col(f"`{k}`"), F.lit(0)).alias(f"mix_{k}") for k in keys])
    feats = base.join(mix, "ip").select(
        "ip",
        F.log1p("_n").alias("log_findings"),
        F.log1p("_ports").alias("log_ports"),
        F.log1p("_sessions").alias("log_sessions"),
        F.coalesce("max_cvss", F.lit(0.0)).alias("max_cvss"),
        F.coalesce("mean_cvss", F.lit(0.0)).alias("mean_cvss"),
        F.coalesce("max_bonus", F.lit(0)).cast("double").alias("max_bonus"),
        *[(F.col(c) / F.col("_n")).alias(c) for c in mix_cols],
        F.col("_n").alias("findings"),
    )
    names = ["log_findings", "log_ports", "log_sessions", "max_cvss", "mean_cvss", "max_bonus", *mix_cols]
    return feats, names


# Network neighbourhood of an address: its first three dotted groups.
_PREFIX = r"^([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})\.[0-9]{1,3}$"

NEIGHBOUR_FEATURES = ["neighbour_rate", "log_neighbours"]


def labelled_hosts(features: DataFrame, reputation: DataFrame) -> DataFrame:
    """Features with ``lookup_state`` (ok, failed, never), ``label`` (1.0 if reported malicious)
    and the neighbourhood features.

    ``neighbour_rate`` is the share of malicious hosts among the *other*
    looked-up hosts of the same /24 network (the host's own label is left
    out, so it never leaks into its features); ``log_neighbours`` counts them.
    """
    rep = reputation.select("ip", "lookup_ok", "malicious_reports")
    joined = features.join(rep, "ip", "left")
    state = F.when(F.col("lookup_ok").isNull(), F.lit("never")).when(F.col("lookup_ok"), F.lit("ok")).otherwise(
        F.lit("failed")
    )
    hosts = (
        joined.withColumn("lookup_state", state)
        .withColumn("label", F.when(F.col("lookup_ok") & (F.col("malicious_reports") > 0), 1.0).otherwise(0.0))
        .withColumn("_known", F.when(F.col("lookup_state") == "ok", 1.0).otherwise(0.0))
        .withColumn("_net", F.regexp_extract("ip", _PREFIX, 1))
        .drop("lookup_ok", "malicious_reports")
    )
    nets = hosts.groupBy("_net").agg(F.sum("_known").alias("_k"), F.sum("label").alias("_m"))
    others_known = F.col("_k") - F.col("_known")
    others_bad = F.col("_m") - F.col("label")
    return hosts.join(nets, "_net", "left").select(
        *[c for c in hosts.columns if not c.startswith("_")],
        F.when((F.col("_net") != "") & (others_known > 0), others_bad / others_known).otherwise(0.0).alias(
            "neighbour_rate"
        ),
        F.log1p(F.when(F.col("_net") != "", others_known).otherwise(0.0)).alias("log_neighbours"),
    )


def train(labelled: DataFrame, feature_names: list[str]) -> PipelineModel:
    """Fit scaling and a regularised logistic regression on hosts with a usable lookup."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_names, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    return pipeline.fit(labelled.filter(F.col("lookup_state") == "ok"))


def held_out_auc(labelled: DataFrame, feature_names: list[str], test_share: float = 0.3) -> float:
    """Area under the ROC curve on a hash-chosen share of the hosts with usable lookups."""
    known = labelled.filter(F.col("lookup_state") == "ok")
    held = F.pmod(F.xxhash64(F.lit(SEED), "ip"), F.lit(1000)) < F.lit(int(test_share * 1000))
    model = train(known.filter(~held), [*feature_names, *NEIGHBOUR_FEATURES])
    scored = model.transform(known.filter(held))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def reputation_gap_model(records: DataFrame, reputation: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hosts without a usable lookup with their predicted probability of malicious reports."""
    features, names = host_features(records, catalog)
    labelled = labelled_hosts(features, reputation)
    model = train(labelled, [*names, *NEIGHBOUR_FEATURES])
    gaps = labelled.filter(F.col("lookup_state") != "ok")
    scored = model.transform(gaps)
    return scored.select(
        "ip",
        "lookup_state",
        "findings",
        vector_to_array("probability")[1].alias("malicious_probability"),
    )
