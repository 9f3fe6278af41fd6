"""Prepare a training corpus from a table of documents, stage by stage.

Each stage takes ``(spark, docs, data_dir)``; what it returns is written as
Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of the documents.

Rows without an id, and rows that share one, are treated like any others: where
there are such rows, stages number all rows anew. Of repeated rows one stays. A null text is empty. Documents without a letter have
no language and go. A null ``source`` is a source of its own. Other columns
are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcope.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup, queries
from exposcope.session import new_work_dir


def numbered(docs: DataFrame) -> DataFrame:
    """``row, doc`` per document: a number of its own, and all its columns.

    Ids that are all there and all different serve as they are. Otherwise the
    rows are numbered and stored, so that every later read sees the same numbers.
    """
    counted = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if counted.rows == counted.ids:
        return docs.select(F.col("doc_id").alias("row"), F.struct("*").alias("doc"))
    path = f"{new_work_dir(docs.sparkSession, 'numbered')}/documents"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def by_row(rows: DataFrame) -> DataFrame:
    """The numbered documents as operators read them, with the number in place of the id."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source")


def chosen(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered documents whose numbers are among the ``doc_id`` of ``kept``."""
    return rows.join(kept.select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; profiles are learned from the documents themselves."""
    rows = numbered(docs)
    judged = language_id.identify_languages(by_row(rows), language_id.learn_profiles(docs))
    return chosen(rows, judged.filter(F.col("lang_pred") != language_id.UNKNOWN))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows = numbered(docs)
    return chosen(rows, exact_dedup.exact_duplicates(by_row(rows)).filter("kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = numbered(docs)
    return chosen(rows, near_dedup.near_duplicates(by_row(rows)).filter("kept"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source has its share of the mix."""
    rows = numbered(docs)
    mix = mixing.mix_documents(by_row(rows)).filter("copies > 0")
    copies = mix.select(F.col("doc_id").alias("row"), F.explode(F.sequence(F.lit(1), "copies")))
    return rows.join(copies, "row").select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encode_documents(docs, queries.rank_path())


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("distinct_contents", distinct_contents),
    ("mixed_sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``data_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
