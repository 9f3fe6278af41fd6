"""The training-data jobs over a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcope.llm import (
    byte_bpe,
    chat_trees,
    exact_dedup,
    language_id,
    language_model,
    middle_fill,
    mixing,
    near_dedup,
    quality_model,
    quality_rules,
    secret_scan,
    sharding,
    whitening,
)
from exposcope.session import new_work_dir

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(modulus: int) -> Column:
    """A document's fold by its id, for holding some out; one without an id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus, F.lit(0))


def rank_path() -> str:
    """The multilingual rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for every document."""
    return byte_bpe.encode_documents(documents(spark, data_dir), rank_path(), with_ids=False)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes."""
    return sharding.shard_documents(documents(spark, data_dir), shards=40)


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    return mixing.mix_documents(documents(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and the verdict on it and its host; a document's source is its host."""
    return quality_rules.judge_documents(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the smallest one that it is linked to by near-identical sets of 3-word runs."""
    return near_dedup.near_duplicates(documents(spark, data_dir), shingle_words=3, min_percent=85)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by profiles learned from two thirds of them."""
    docs = documents(spark, data_dir)
    profiles = language_id.learn_profiles(docs.filter(fold(3) != 1))
    judged = language_id.identify_languages(docs, profiles)
    return judged.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels of four fifths of them."""
    path = new_work_dir(spark, "quality-features")
    quality_model.feature_rows(documents(spark, data_dir)).write.parquet(path)
    rows = spark.read.parquet(path)
    model = quality_model.learn(rows.filter(fold(5) != 0), spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = rows.select("doc_id", (fold(5) == 0).alias("held_out"), quality_model.quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_model.GOOD_FROM).cast("int"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    docs = documents(spark, data_dir)
    return secret_scan.find_secrets(docs, secret_scan.learn_network(docs))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under models learned from six sevenths of them."""
    docs = documents(spark, data_dir)
    scored = language_model.score_documents(docs, fold(7) != 2, rank_path())
    return scored.withColumn("held_out", fold(7) == 2)


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and proof that the text can be rebuilt."""
    moved = middle_fill.fill_in_middle(documents(spark, data_dir))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle_fill.restored(), 256).alias("restored_sha256"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 widest directions of the embeddings: a row for each vector and component."""
    result = whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    shares = F.array(*map(F.lit, result.explained)).cast("array<double>")
    return result.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(result.n).cast("long").alias("n"),
        # Null where even a long can't hold the exact sum.
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation as its training sequence gives it back: digests of its turns and of what is trained on."""

    def read(tree: dict, member: dict) -> tuple:
        nodes = chat_trees.turns_of(tree, member)
        turns = [chat_trees.read_turn(node["text"]) for node in nodes]
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained = "".join(
            chat_trees.unescape(node["text"][node["body_start"] - node["start"] : node["body_end"] - node["start"]])
            for node in nodes
            if node["trained"]
        )
        return (
            member["conv_id"],
            len(turns),
            hashlib.sha256(whole.encode()).hexdigest(),
            len(trained),
            hashlib.sha256(trained.encode()).hexdigest(),
            sum(len(node["text"]) for node in nodes),
        )

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                tree = {name: batch.column(name)[at].as_py() for name in ("nodes", "conversations")}
                found = zip(*(read(tree, member) for member in tree["conversations"]), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = ["long", "long", "string", "long", "string", "long"]
    schema = ", ".join(map(" ".join, zip(names, types, strict=True)))
    return chat_trees.format_conversations(turns).mapInArrow(digests, schema)
