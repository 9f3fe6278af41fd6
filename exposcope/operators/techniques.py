"""Attack-technique ingest, keyword scoring and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposcope.operators.positions import positions

# Keyword weights: base score 5, and each keyword adds its weight once when it
# occurs in the lower-cased name or description.
BASE_SCORE = 5
NAME_KEYWORDS = {"credential": 3, "privilege": 3, "execution": 2, "persistence": 2, "lateral": 2}
DESCRIPTION_KEYWORDS = {"administrator": 2, "remote": 2, "bypass": 2, "stealth": 1}

# Scores at or above this are critical (so 9 or more).
CRITICAL_THRESHOLD = 8.9

TECHNIQUE_TYPE = "attack-pattern"

INGEST_COLUMNS = ["object_seq", "bundle_id", "stix_id", "name", "description", "revoked", "deprecated", "modified"]


def technique_ingest(objects: DataFrame) -> DataFrame:
    """Attack-pattern objects as stored; revoked, deprecated and repeated objects are kept."""
    return objects.filter(F.col("type") == TECHNIQUE_TYPE).select(*INGEST_COLUMNS)


TECHNIQUE_INGEST_SQL = """
SELECT object_seq, bundle_id, stix_id, name, description, revoked, deprecated, modified
FROM threat_objects WHERE type = 'attack-pattern'
"""


def keyword_score(name: Column | str, description: Column | str) -> Column:
    """``5`` plus the weight of each keyword found in the lower-cased texts (NULL adds nothing)."""
    n = F.lower(F.col(name) if isinstance(name, str) else name)
    d = F.lower(F.col(description) if isinstance(description, str) else description)
    score: Column = F.lit(BASE_SCORE)
    for word, weight in NAME_KEYWORDS.items():
        score = score + F.when(n.contains(word), F.lit(weight)).otherwise(F.lit(0))
    for word, weight in DESCRIPTION_KEYWORDS.items():
        score = score + F.when(d.contains(word), F.lit(weight)).otherwise(F.lit(0))
    return score.cast("int")


def _score_sql() -> str:
    parts = [str(BASE_SCORE)]
    for word, weight in NAME_KEYWORDS.items():
        parts.append(f"CASE WHEN coalesce(contains(lower(name), '{word}'), false) THEN {weight} ELSE 0 END")
    for word, weight in DESCRIPTION_KEYWORDS.items():
        parts.append(f"CASE WHEN coalesce(contains(lower(description), '{word}'), false) THEN {weight} ELSE 0 END")
    return "CAST(" + " + ".join(parts) + " AS INTEGER)"


def scored_techniques(objects: DataFrame) -> DataFrame:
    """Ingested techniques with all their columns and ``score``."""
    return technique_ingest(objects).withColumn("score", keyword_score("name", "description"))


def technique_score(objects: DataFrame) -> DataFrame:
    """``object_seq, name, score`` for every ingested technique."""
    return scored_techniques(objects).select("object_seq", "name", "score")


TECHNIQUE_SCORE_SQL = f"""
SELECT object_seq, name, {_score_sql()} AS score FROM threat_objects WHERE type = 'attack-pattern'
"""


def critical_techniques(objects: DataFrame) -> DataFrame:
    """Techniques scoring at or above the critical threshold, highest first."""
    hits = technique_score(objects).filter(F.col("score") >= CRITICAL_THRESHOLD)
    ranked = positions(hits, [], [("score", False)], "object_seq")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "object_seq", "name", "score")


CRITICAL_TECHNIQUES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, object_seq) AS INTEGER) AS rank, object_seq, name, score
FROM ({TECHNIQUE_SCORE_SQL}) WHERE score >= 8.9
"""


def top_techniques(objects: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores; ties keep arrival order (``object_seq``)."""
    top = technique_score(objects).orderBy(F.col("score").desc(), F.col("object_seq").asc()).limit(k)
    # At most k rows reach this window.
    order = Window.orderBy(F.col("score").desc(), F.col("object_seq").asc())
    return top.select(F.row_number().over(order).alias("rank"), "object_seq", "name", "score")


TOP_TECHNIQUES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, object_seq) AS INTEGER) AS rank, object_seq, name, score
FROM ({TECHNIQUE_SCORE_SQL}) ORDER BY score DESC, object_seq LIMIT 10
"""


def technique_count(objects: DataFrame) -> DataFrame:
    """Exactly one row: techniques ingested and distinct object ids among them."""
    return technique_ingest(objects).agg(
        F.count(F.lit(1)).alias("techniques"), F.count_distinct("stix_id").alias("distinct_objects")
    )


TECHNIQUE_COUNT_SQL = """
SELECT count(*)::BIGINT AS techniques, count(DISTINCT stix_id)::BIGINT AS distinct_objects
FROM threat_objects WHERE type = 'attack-pattern'
"""


def technique_score_distribution(objects: DataFrame) -> DataFrame:
    """Techniques per score value and their share of all techniques."""
    counts = technique_score(objects).groupBy("score").agg(F.count(F.lit(1)).alias("techniques"))
    # Scores range 5 to 24, so at most 20 rows reach this window.
    everything = Window.partitionBy(F.lit(0))
    return counts.select(
        "score", "techniques", (F.col("techniques") / F.sum("techniques").over(everything)).alias("share")
    )


TECHNIQUE_SCORE_DISTRIBUTION_SQL = f"""
SELECT score, count(*)::BIGINT AS techniques, count(*) / sum(count(*)) OVER () AS share
FROM ({TECHNIQUE_SCORE_SQL}) GROUP BY score
"""


def current_techniques(objects: DataFrame) -> DataFrame:
    """The current catalog: the latest version of each object, revoked and deprecated ones dropped."""
    scored = scored_techniques(objects)
    latest = scored.groupBy("stix_id").agg(
        F.max(F.struct("modified", "object_seq", "name", "score", "revoked", "deprecated", "description")).alias("_v")
    )
    return latest.select("stix_id", "_v.*").filter(
        ~F.coalesce(F.col("revoked"), F.lit(False)) & ~F.coalesce(F.col("deprecated"), F.lit(False))
    )


def current_technique_ranking(objects: DataFrame) -> DataFrame:
    """The current catalog, ranked by score then arrival."""
    current = current_techniques(objects)
    ranked = positions(current.select("stix_id", "object_seq", "name", "score"), [], [("score", False)], "object_seq")
    return ranked.select("stix_id", "object_seq", "name", "score", F.col("rank").cast("int").alias("rank"))


CURRENT_TECHNIQUE_RANKING_SQL = f"""
WITH s AS (SELECT *, {_score_sql()} AS score FROM threat_objects WHERE type = 'attack-pattern'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stix_id ORDER BY modified DESC, object_seq DESC) AS rn
                     FROM s) WHERE rn = 1 AND NOT coalesce(revoked, false) AND NOT coalesce(deprecated, false))
SELECT stix_id, object_seq, name, score,
       CAST(row_number() OVER (ORDER BY score DESC, object_seq) AS INTEGER) AS rank
FROM l
"""
