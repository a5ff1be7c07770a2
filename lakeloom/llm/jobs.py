"""Jobs that run the operators with production settings on the tables in an input directory.

The directory contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id, toxic) and
`embeddings` (vec_id, embedding). Large outputs are returned as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lakeloom.llm import bpe
from lakeloom.llm.embedding_dedup import near_duplicate_vectors
from lakeloom.llm.exact_dedup import DedupStream
from lakeloom.llm.jaccard_join import near_duplicate_groups
from lakeloom.llm.mixing import mix_sources
from lakeloom.llm.substring_dedup import remove_repeated_passages
from lakeloom.llm.token_counts import count_tokens
from lakeloom.llm.token_store import read_tokens, write_tokens
from lakeloom.llm.toxicity import score_toxicity, train_toxicity
from lakeloom.llm.toxicity_model import ToxicityModel
from lakeloom.sources.inputs import input_path
from lakeloom.sources.scratch import new_scratch_path


def read_corpus_table(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(input_path(input_dir, table))


def is_held_out() -> Column:
    """Return whether a `doc_id` is in the 20% holdout set reserved for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, input_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents outside the holdout set."""
    return train_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, input_dir, "labels").filter(
            ~is_held_out()
        ),
    )


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Build a mix 1.5x the corpus size, cycling source weights 5, 2, 1, with at most two copies per document."""
    return mix_sources(docs, weights=(5, 2, 1), scale=1.5, max_copies=2)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each row to word-level BPE `ids`, adding SHA-256 digests of the ids and of the decoded text."""
    return bpe.encode(docs, "word_bpe_49k.json", with_decoded=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_corpus_table(spark, input_dir)
    return score_toxicity(docs, train_toxicity_model(docs, input_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(
        read_corpus_table(spark, input_dir, "embeddings"), threshold=0.9
    )


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    return encode_with_digests(read_corpus_table(spark, input_dir)).drop("ids")


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the tokens in each document and flag those that exceed a 4,096-token context window."""
    return count_tokens(
        read_corpus_table(spark, input_dir), "piece_bpe_32k.model", limit=4096
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the document files and group texts that are identical after normalising runs of whitespace."""
    stream = DedupStream(
        source=input_path(input_dir, "documents"), folder=new_scratch_path(spark)
    )
    stream.advance(spark)
    return stream.groups(spark).withColumnRenamed("digest", "text_sha256")


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeats of passages of 20 or more words, and return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, input_dir), window=20)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def packed_tokens(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token ids, by default to a scratch folder, and read it back."""
    folder = folder or new_scratch_path(spark)
    write_tokens(
        read_corpus_table(spark, input_dir), folder, "byte_bpe_50k.json", end_id=0
    )
    return read_tokens(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many times `build_standard_mix` samples each document."""
    mix = build_standard_mix(read_corpus_table(spark, input_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, input_dir), words=4, threshold=0.85
    ).drop("kept")
