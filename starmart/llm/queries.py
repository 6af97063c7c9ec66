"""The corpus operators applied to a folder of tables, as functions of ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe_automaton,
    lines,
    masked_lm,
    packing,
    pu_quality,
    quality_rules,
    repeats,
    rotation_codes,
    simhash,
    source_terms,
    vector_codes,
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the quality rules on every document."""
    rows = quality_rules.ledger(documents(spark, folder))
    return rows.select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(quality_rules.FULL_POLICY).alias("kept"),
        "failures",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return the number of tokens and digests of ids and decoded text."""
    rows = bpe_automaton.encode(documents(spark, folder), tokenizer_file(), decoded=True)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack(packing.cut(documents(spark, folder), tokenizer_file()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(documents(spark, folder), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated string of 100 bytes takes from each document."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return repeats.remove_repeats(documents(spark, folder), length=100).select(
        "doc.doc_id",
        (F.octet_length("kept") + gone).cast("long").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of three lines or more, and the long passages in fewer lines, that occurred earlier."""
    return lines.remove_lines(documents(spark, folder), run=3).select("doc.doc_id", "text", "n_lines", "n_removed")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned without the labels of a held-out quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out).where("quality IS NOT NULL")
    # The labelled rows are a fair draw, so their share of good ones estimates the class prior.
    prior = labels.agg(F.avg("quality")).first()[0]
    prior = 0.5 if prior is None else min(max(prior, 0.05), 0.95)
    model = pu_quality.train(docs.where(~held_out), labels.where("quality = 1"), prior)
    scored = pu_quality.score(docs, model, prior)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The pseudo-log-likelihood of every document under a model trained on all of them."""
    return masked_lm.score(documents(spark, folder))


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error and that of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(vector_codes.whole_vectors(embeddings(spark, folder)))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that mark each source."""
    return source_terms.divergence(documents(spark, folder), min_docs=30, top=50)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.93 or more: links and group of every vector."""
    groups = rotation_codes.near_duplicates(embeddings(spark, folder), similarity=0.93)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
