"""Clean a table of documents for language-model training, stage by stage.

Each stage works on all documents that the one before it kept, and its result is
written as Parquet before the next one starts, so a lost executor costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import decode_ids, encode_texts, read_ranks, tokenizer_from_ranks
from quarry.llm.contamination import remove_contaminated
from quarry.llm.language_id import keep_identified
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.session import work_path
from quarry.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without letters and those that mix languages throughout."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; ``n_chars``, if there, follows, and emptied documents go."""
    left = remove_repeated_passages(docs)
    left = left.where("size(removed_starts) = 0 or trim(text) <> ''").select(*docs.columns)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more consists of benchmark passages."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document, their number, and the checksum of the bytes they decode to.

    The ids are written before they are decoded, so a task needs one Python worker at a time.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokenizer = tokenizer_from_ranks(ranks)
    encoded = encode_texts(docs, tokenizer, checksum="ids_sha256").withColumn("n_tokens", F.size("ids"))
    path = work_path(spark, "corpus-ids")
    encoded.write.parquet(path)
    return decode_ids(spark.read.parquet(path), tokenizer).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_copies),
    ("repeated_passages", drop_passages),
    ("decontamination", drop_benchmark),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
