"""Turn raw documents into token ids: filter toxicity, remove exact and near duplicates, mix, and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns.

Every stage treats null text as empty, never truncates long text, passes through nulls in other columns
and extra columns of any name, and returns no rows for empty input. Up to the mix stage, rows with a
null id are dropped and rows are deduplicated by id.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm.corpus import deduplicate_by_id, exclude_documents
from lakeloom.llm.exact_dedup import exact_duplicate_groups
from lakeloom.llm.jaccard_join import near_duplicate_groups
from lakeloom.llm.jobs import (
    encode_with_digests,
    read_corpus_table,
    build_standard_mix,
    train_toxicity_model,
)
from lakeloom.llm.mixing import repeat_documents
from lakeloom.llm.toxicity import drop_toxic
from lakeloom.sources.scratch import materialise, new_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop documents that score 0.5 or higher."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, keeping the smallest id in each group."""
    return exclude_documents(
        deduplicate_by_id(docs), exact_duplicate_groups(docs).filter("NOT kept")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates (5-word shingles, Jaccard >= 0.8)."""
    return exclude_documents(
        deduplicate_by_id(docs),
        near_duplicate_groups(docs, words=5, threshold=0.8).filter("NOT kept"),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return repeat_documents(docs, build_standard_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256, ids) for every row, including repeats."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with scratch_scope(spark):
            docs = materialise(stage(spark, docs, sf_dir), output_path)
    return docs
