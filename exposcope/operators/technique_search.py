"""A stored word index of the current attack techniques, and ranked search in it.

Scores are those of BM25 with k1 = 1.2 and b = 0.75. The index keeps every
word's occurrences with the length of their document, so a search reads the
postings of its words and no description.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposcope.operators.techniques import current_techniques

WORD = r"[\p{L}\p{Nd}]+"
K1, B = 1.2, 0.75


def words_in(text: Column) -> Column:
    """The runs of letters and digits in a text, in lower case."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)


def write_index(objects: DataFrame, path: str) -> None:
    """Store ``documents`` (``object_seq, stix_id, name, length``) and ``postings`` (``word, object_seq, times, length``)."""
    words = F.concat(words_in(F.col("name")), words_in(F.col("description")))
    read = current_techniques(objects).select("object_seq", "stix_id", "name", words.alias("words"))
    documents = read.withColumn("length", F.size("words"))
    documents.drop("words").write.parquet(f"{path}/documents")
    # Sorted by word, so that a search skips the parts of the files without its words.
    found = documents.select("object_seq", "length", F.explode("words").alias("word"))
    postings = found.groupBy("word", "object_seq", "length").agg(F.count("*").alias("times"))
    postings.repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{path}/postings")


def search(texts: DataFrame, key: str, text: str, path: str, best: int = 10) -> DataFrame:
    """For each row of ``texts`` the ``best`` techniques: ``key, rank, object_seq, stix_id, name, score``.

    Repeated words of a text count once; techniques without any of them don't appear.
    """
    spark = texts.sparkSession
    documents, postings = (spark.read.parquet(f"{path}/{name}") for name in ("documents", "postings"))
    n_documents, mean_length = documents.agg(F.count("*"), F.avg("length")).first()
    wanted = texts.select(key, F.explode(F.array_distinct(words_in(F.col(text)))).alias("word"))
    matches = postings.join(wanted.select("word").distinct(), "word", "left_semi")
    spread = matches.groupBy("word").agg(F.count("*").alias("n"))

    rarity = F.log(1 + (F.lit(n_documents) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    norm = K1 * (1 - B + B * F.col("length") / F.lit(mean_length or 1.0))
    weighed = matches.join(spread, "word").select(
        "word", "object_seq", (rarity * (K1 + 1) * F.col("times") / (F.col("times") + norm)).alias("part")
    )
    # Rounded first: sums in another order may differ in their last digits.
    scores = wanted.join(weighed, "word").groupBy(key, "object_seq").agg(F.round(F.sum("part"), 6).alias("score"))
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("object_seq").asc())
    top = scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return top.join(documents, "object_seq").select(key, "rank", "object_seq", "stix_id", "name", "score")
