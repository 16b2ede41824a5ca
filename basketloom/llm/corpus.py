"""Helpers shared by all operators: table readers, tokenization rules and document key handling."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table (vec_id, embedding, label)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def sanitized_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` cast to bigint and `sanitized_text` as `text`."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))


def word_count(text: Column) -> Column:
    """Count the words in `text`."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Make `key` unique and non-null, for operators whose output references rows by key.

    Drops rows with a null key and keeps the row with the greatest `content_col` value for each key.
    Only the key column is shuffled unless duplicates exist.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    packed = df.select(key, content_col, F.struct("*").alias("row"))
    return (
        packed.groupBy(key)
        .agg(F.max_by("row", F.struct(content_col, F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_documents(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` distinct (doc_id, text) rows, or all of them if there are fewer.

    Sampling is hash-based, so the result does not depend on partitioning.
    """
    stride = max(1.0, docs.count() / sample_size)
    return docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) < (1 << 53) / stride
    ).distinct()
