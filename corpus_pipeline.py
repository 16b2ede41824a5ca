"""Convert raw documents to token ids: filter by quality, drop exact and near duplicates, mix sources, encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
return rows of `docs` with every column unchanged, regardless of column names.

Edge cases: the first stage drops null and blank texts, and the second drops duplicate rows. The third drops rows
with a null id and, among rows sharing an id, keeps the one whose text sorts last. A null source is mixed as
a separate source. Empty input produces empty output. No stage truncates very long texts, and a task needs memory
of about 40 times the size of its longest text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.folders import RollingCheckpoint, temporary_tables
from basketloom.llm import bpe
from basketloom.llm.corpus import read_documents
from basketloom.llm.exact_dedup import drop_duplicates
from basketloom.llm.jaccard import drop_near_copies
from basketloom.llm.mixing import CorpusMix, assign_cyclic_weights
from basketloom.llm.pretokens import resolve_tokenizer_path
from basketloom.llm.quality import QualityClassifier
from basketloom.llm.queries import RANK_FILE, SOURCE_WEIGHTS
from basketloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on `docs` and drop the documents it rejects."""
    return QualityClassifier.fit(docs).keep_good(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on ASCII-lowercased text, keeping the document with the largest id."""
    return drop_duplicates(docs, keep="largest")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts linked by Jaccard similarity >= 0.75 on five-word shingles."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count with cyclic source weights 5, 2, 1. A row appears once per draw."""
    return CorpusMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode the mixed corpus, returning (doc_id, n_tokens, ids) for every row."""
    encoded_df = bpe.encode(docs, bpe.read_ranks(resolve_tokenizer_path(RANK_FILE)))
    return encoded_df.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing to Parquet between stages.

    Once a stage is checkpointed, its temporary tables and the previous checkpoint are deleted.
    """
    docs = read_documents(spark, sf_dir)
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES[:-1]:
        with temporary_tables(spark):
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="the folder that holds documents.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the token ids",
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
