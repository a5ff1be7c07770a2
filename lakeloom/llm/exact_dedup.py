"""Exact streaming deduplication of documents, with no limit on the time between duplicates.

State is stored in RocksDB without expiry and has one entry per text digest: the id of the first document
with that digest and its locator (file path and row index). Texts are not stored in the state. When a
digest repeats, both texts are fetched by locator and compared in full, so a hash collision cannot drop
a document.

The state is a streaming aggregation, so duplicates are partially aggregated before the shuffle. Even a
text that makes up a third of the corpus causes no skew in the task that holds its state entry.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from lakeloom.functions.common import coalesce_string, quote_text
from lakeloom.llm.corpus import deduplicate_by_id, broadcast_if_small, select_texts
from lakeloom.operators.joins import splittable_join
from lakeloom.session import settings, filter_unset_settings
from lakeloom.sources import files
from lakeloom.sources.scratch import (
    keeps_only_result,
    materialise,
    materialise_and_count,
    new_scratch_path,
    scratch_scope,
)

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}
_STATE_TUNING_CONF = {
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "256",
    # Without these, each partition preallocates megabytes of disk and retains its disk and memory after the run.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE}.unloadOnCommit": "true",
}

_DOCUMENT_SCHEMA = "doc_id long, text string"
# `variant` holds the text on a hash collision (it differs from the first text with its digest); otherwise it is empty.
_DEDUP_RESULT_SCHEMA = "doc_id long, digest string, variant string, first_id long"


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return regexp_replace(coalesce_string(text), r"\s(?:\s+|(?<! ))", " ")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as lowercase hex."""
    return sha2(text, 256)


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates Parquet files as they arrive in `source`. The files must not be moved or modified.

    State and results are persisted in `folder`, so a later session resumes from the checkpoint. Each
    micro-batch rereads the files containing the first occurrences of its repeated digests, so by default
    a backlog is processed as a single batch.

    Null texts are treated as empty and long texts are not truncated. Rows with a null id are dropped, and
    a redelivered document counts once. An id that arrives with different texts gets one result per text.
    Extra columns are ignored, and empty input produces no results.
    """

    source: str
    folder: str
    files_per_batch: int | None = None
    digest: Callable[[Column], Column] = sha256

    def advance(self, spark: SparkSession) -> None:
        """Process the files that have arrived since the last call."""
        # By default Spark skips a new file whose modification time is a week behind the newest one.
        options = {"maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        parent, _, name = self.source.rpartition("/")
        # The streaming file source requires a directory or glob, so pass a single file as a glob.
        path = (
            f"{parent}/{{{name}}}" if files.is_file(spark, self.source) else self.source
        )
        stream_df = _with_locator(
            spark.readStream.schema(_DOCUMENT_SCHEMA).options(**options).parquet(path)
        )

        # Each file also gets a state entry, so a micro-batch's updates identify its input files.
        state_keys = posexplode(
            array(self.digest(normalise_whitespace("text")), "locator.file")
        ).alias("is_file", "key")
        occurrence = struct(current_timestamp().alias("arrived"), "doc_id", "locator")
        state = (
            stream_df.select(state_keys, occurrence.alias("sighting"))
            .groupBy("key", "is_file")
            .agg(F.min("sighting").alias("first"), count("*").alias("sightings"))
        )
        files.make_folder(spark, files.join(self.folder, "verdicts"))
        with settings(
            spark,
            _ROCKSDB_STATE_CONF | filter_unset_settings(spark, _STATE_TUNING_CONF),
        ):
            query = (
                state.writeStream.outputMode("update")
                .foreachBatch(self._judge)
                .trigger(availableNow=True)
                .start(checkpointLocation=files.join(self.folder, "state"))
            )
        query.awaitTermination()

    def verdicts(self, spark: SparkSession) -> DataFrame:
        """Return (doc_id, digest, variant, first_id) for all processed documents. Results are immutable."""
        # A micro-batch replayed after a crash appends the same results again, so deduplicate on read.
        return (
            spark.read.schema(_DEDUP_RESULT_SCHEMA)
            .parquet(files.join(self.folder, "verdicts"))
            .distinct()
        )

    def groups(self, spark: SparkSession) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, digest) for all processed documents; the smallest id is kept."""
        results = self.verdicts(spark)
        group_keys = ["digest", "variant"]
        groups = results.groupBy(*group_keys).agg(
            F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        return splittable_join(results, groups, group_keys).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )

    def _judge(self, updates: DataFrame, _batch_id: int) -> None:
        """Write a deduplication result for each document in a micro-batch, given its updated state entries."""
        with scratch_scope(updates.sparkSession):
            updates = materialise(updates.filter("is_file = 1 OR sightings > 1"))
            batch_docs = self._read(updates.filter("is_file = 1").select("key"))
            digests = batch_docs.select(
                "doc_id",
                "locator",
                self.digest(normalise_whitespace("text")).alias("digest"),
            )
            first_seen = updates.filter("is_file = 0").select(
                col("key").alias("digest"), "first"
            )
            is_candidate = col("locator") != col("first.locator")
            joined, num_candidates = materialise_and_count(
                splittable_join(digests, first_seen, ["digest"], "left"), is_candidate
            )
            if num_candidates:
                joined = joined.join(
                    materialise(self._false_hits(joined.filter(is_candidate))),
                    "locator",
                    "left",
                )
            results = joined.select(
                "doc_id",
                "digest",
                (coalesce_string("variant") if num_candidates else lit("")).alias(
                    "variant"
                ),
                coalesce("first.doc_id", "doc_id").alias("first_id"),
            )
            results.write.parquet(files.join(self.folder, "verdicts"), mode="append")

    def _false_hits(self, candidates: DataFrame) -> DataFrame:
        """Return (locator, variant) for hash collisions, whose text differs from the first with the same digest."""
        pairs = candidates.select("locator", col("first.locator").alias("original"))
        locators = pairs.select(explode(array("locator", "original")).alias("locator"))
        locator_hashes = broadcast_if_small(
            locators.select(xxhash64("locator").alias("place")).distinct()
        )
        source_docs = self._read(locators.select("locator.file").distinct())
        matched_docs = source_docs.join(
            locator_hashes, xxhash64("locator") == col("place"), "left_semi"
        )
        texts = materialise(
            matched_docs.select("locator", normalise_whitespace("text").alias("text"))
        )
        text_pairs = splittable_join(
            pairs.join(texts, "locator"), texts.toDF("original", "known"), ["original"]
        )
        return text_pairs.filter("text <> known").select(
            "locator", concat(lit("="), "text").alias("variant")
        )

    def _read(self, file_paths: DataFrame) -> DataFrame:
        """Read documents from the given source files without opening any others."""
        source_df = file_paths.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(
            self.source
        )
        # Build the filter as SQL so the paths reach the JVM in one call rather than one call per path.
        quoted_paths = ", ".join(quote_text(path) for [path] in file_paths.collect())
        return _with_locator(
            source_df.filter(
                f"_metadata.file_path IN ({quoted_paths})" if quoted_paths else "false"
            )
        )


def _with_locator(source_df: DataFrame) -> DataFrame:
    locator = expr(
        "named_struct('file', _metadata.file_path, 'row', _metadata.row_index)"
    )
    return source_df.select("doc_id", "text", locator.alias("locator")).filter(
        isnotnull("doc_id")
    )


@keeps_only_result
def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return `DedupStream.groups` for a DataFrame, first staging it as Parquet so that rows have locators.

    Texts are duplicates if they are identical after `normalise_whitespace`; null and empty texts form one
    group. Rows with a null id are dropped, duplicate ids count once, extra columns are ignored, and empty
    input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    stream = DedupStream(source=new_scratch_path(spark), folder=new_scratch_path(spark))
    deduplicate_by_id(select_texts(docs)).write.parquet(stream.source)
    stream.advance(spark)
    return stream.groups(spark)
