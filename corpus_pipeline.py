"""From raw documents to token ids for training, in five stages.

``run`` applies the stages to the documents of a folder.  Each stage takes what the one
before it kept, and its result is written as Parquet before the next begins, so a lost
executor costs at most one stage.  All but the last stage return the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm import bpe, jobs, mixing, near_copies, quality, repeats
from hourlake.llm.frames import free_name, text_key
from hourlake.sources.tables import load_table
from hourlake.sources.workspace import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from the labelled ones.

    Null and empty texts are scored like any other text without words.
    """
    described = docs.select("doc_id", quality.describe("text").alias("statistics"))
    score = jobs.learned_quality(described, load_table(spark, folder, "labels")).column()
    return docs.where(score(quality.describe("text")) >= jobs.GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near copies."""
    return near_copies.keep_one_per_class(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out passages of 35 words that occur more than once; ``n_chars``, if present, follows the text.

    A document that consists of such passages stays, with an empty text.
    """
    packed = docs.select(F.struct(*docs.columns).alias("row"), "text")
    cut = repeats.remove_repeats(packed)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*[new.get(c.lower(), F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops or repeats documents so that each source has its share of the words.

    A document that is taken in part stays whole.  Rows that repeat an id and its text are taken alike.
    """
    rows = docs.select("doc_id", "source", text_key(F.col("text")).alias("key"), mixing.count_words(F.col("text")).alias("size"))
    mixed = jobs.mix_weighted(rows, jobs.document_quality(spark, folder))
    times = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    plan = mixed.withColumn("times", times).where("times > 0").groupBy("doc_id", "source", "key").agg(F.max("times").alias("times"))
    key, own = free_name(docs, "key"), free_name(docs, "plan")
    plan = plan.select(F.col("key").alias(key), F.struct("doc_id", "source", "times").alias(own))
    same = F.col("doc_id").eqNullSafe(F.col(own)["doc_id"]) & F.col("source").eqNullSafe(F.col(own)["source"])
    taken = docs.withColumn(key, text_key(F.col("text"))).join(plan, key).where(same)
    again = free_name(docs, "again")
    return taken.withColumn(again, F.explode(F.sequence(F.lit(1), F.col(own)["times"]))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text.

    Returns doc_id, source, n_tokens, token_ids and exact.  Null and empty texts have no tokens.  The vocabulary is
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokens = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"), tokens.round_trip("text").alias("coded"))
    return coded.select(
        "doc_id", "source", F.size("coded.ids").alias("n_tokens"), F.col("coded.ids").alias("token_ids"), (F.col("coded.text") == F.col("text")).alias("exact")
    )


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeats),
    ("source mixing", mix_sources),
    ("tokenization", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = load_table(spark, folder, "documents")
    place = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
