"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next stage reads it, so a stage can be repeated alone.
Documents that a stage leaves without any text are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import lines, packing, quality_rules, repeats, simhash
from starmart.llm.filters import keep_rows
from starmart.llm.queries import documents, tokenizer_file
from starmart.session import new_work_dir


def _with_text(docs: DataFrame) -> DataFrame:
    """Only documents with text left, their stated length brought up to date."""
    sized = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return keep_rows(sized, F.trim("text", F.lit(quality_rules.SPACES)) != "")


def pass_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_passing(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of three lines or more, and long passages in fewer lines, that occurred earlier."""
    return _with_text(lines.drop_repeated_lines(docs, run=3))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first(docs, shingle=4, distance=4)


def drop_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every string of 100 bytes that also starts earlier."""
    return _with_text(repeats.drop_repeats(docs, length=100))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return packing.pack(packing.cut(docs, tokenizer_file()))


STAGES = [
    ("quality rules", pass_rules),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated strings", drop_strings),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns what the last one wrote."""
    folder, docs = new_work_dir(spark, "corpus"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
