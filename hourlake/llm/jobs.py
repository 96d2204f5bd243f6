"""The operations of this package applied to the tables of one folder.

Each job takes a session and a folder of Parquet tables, works on whole tables
and returns one row per document, vector or page with digests of the real output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm import archive, bpe, lattice, mixing, near_copies, nearest, packing, quality, repeats, sharding, toxicity
from hourlake.llm.frames import materialize, text_key
from hourlake.sources.tables import load_table
from hourlake.sources.workspace import new_work_dir


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Removes passages of 35 words that occur more than once; a digest of what each document keeps."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    cut = repeats.repeated_passages(docs.select("text")).select(
        "text_key", "n_words", "n_removed", repeats.kept_digest(F.col("kept")).alias("kept_sha256"), "copies"
    )
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(cut, "text_key").drop("text_key")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies (weighted similarity of 0.8 or more) and whether it is the one to keep."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    classes = near_copies.near_copy_classes(docs)
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return keyed.join(classes, "text_key").select(
        "doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spreads the documents over 24 shards of nearly equal bytes, equal texts together where they fit."""
    docs = load_table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
        )
    )
    placed = sharding.split_by_size(rows, key="content", size="size", row_id="doc_id", shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight of each labelled document: 1 for good ones, 0.25 for bad ones."""
    labels = load_table(spark, folder, "labels")
    return labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.when(F.max("quality") == 0, 0.25).otherwise(1.0).alias("quality")
    )


def mix_weighted(rows: DataFrame, quality: DataFrame) -> DataFrame:
    """Mix documents (doc_id, source, size and others) with the sampling weights of ``document_quality``."""
    rows = materialize(rows.join(quality, F.col("doc_id") == F.col("labelled"), "left").drop("labelled"))
    return mixing.mix_sources(rows, size="size", quality="quality")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document so that the sources meet their shares of a training mix."""
    docs = load_table(spark, folder, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    mixed = mix_weighted(docs, document_quality(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def own_vocabulary() -> str:
    """Path of ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes every document with a byte-level BPE vocabulary and decodes it again; digests of both."""
    tokens = bpe.Tokenizer(spark, vocabulary or own_vocabulary())
    docs = load_table(spark, folder, "documents").select("doc_id", tokens.round_trip("text").alias("coded"))
    return docs.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Splits every document's tokens into training sequences of 1 to 2,048 tokens that need no padding."""
    packed = packing.pack(load_table(spark, folder, "documents"), vocabulary or own_vocabulary())
    return packed.select(
        "doc_id", "start", "length", packing.ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learned from: a fifth, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learned_quality(described: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model fitted on all labelled documents that are not held out, from their ``statistics``."""
    labels = labels.where(~held_out()).groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("label"))
    return quality.fit_quality(described.select("doc_id", "statistics").join(labels, F.col("doc_id") == F.col("labelled")))


#: Documents that are at least this likely to be good are kept.
GOOD = 0.3


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the quality of every document with a model learned from the labelled ones."""
    docs = load_table(spark, folder, "documents").select("doc_id", quality.describe("text").alias("statistics"))
    described = materialize(docs)
    score = learned_quality(described, load_table(spark, folder, "labels")).column()
    scored = described.select("doc_id", held_out().alias("held_out"), score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


#: Documents that are at least this likely to be toxic are marked.
TOXIC = 0.3


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity (0 to 3) of every document and whether it is toxic, learned from the labelled ones.

    The labels only tell toxic documents from others; their grades are built from the
    number of words that are typical of toxic documents.
    """
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    labels = load_table(spark, folder, "labels").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = toxicity.bounded(labels.where("toxic IS NOT NULL"))
    # The sample is bounded, so its ids go to the documents rather than the texts to their labels.
    bags = docs.join(F.broadcast(chosen), "doc_id").select("toxic", toxicity.word_bag("text").alias("bag"))
    labelled = toxicity.grade_by_hits(materialize(bags))
    severity = toxicity.fit_severity(labelled).column()
    return docs.select("doc_id", held_out().alias("held_out"), severity("text").alias("s")).select(
        "doc_id", "held_out", "s.severity", F.col("s.toxic").alias("chance"), (F.col("s.toxic") >= TOXIC).cast("int").alias("toxic")
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    vectors = load_table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among vectors of one label, and which vector of each component to keep."""
    linked = lattice.linked_vectors(load_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages as web archives, gives every record its own gzip member, and reads them back.

    Sizes and digests of stored payloads are computed on what was read.
    """
    pages = load_table(spark, folder, "pages")
    place = new_work_dir(spark, "archives")
    raw = archive.write_archives(archive.plan_records(pages), place)
    records = archive.read_records(archive.normalise_archives(raw, place), place)
    return records.select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )
