"""Test that every operator returns the same rows after task failures and shuffle output loss."""

import multiprocessing
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from lakeloom import build_session
from lakeloom.llm import jobs, tasks
from lakeloom.llm.arc import write_arc
from lakeloom.llm.warc import convert_arc, read_warc
from lakeloom.sources.scratch import new_scratch_path
from tests.support import to_multiset

RETRY_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.stage.maxConsecutiveAttempts": "20",
    "spark.ui.showConsoleProgress": "false",
}


def converted_archives(spark, input_dir):
    # The IP address and capture date are synthetic test values.
    captures_df = jobs.read_corpus_table(spark, input_dir, "pages").selectExpr(
        "url",
        "'192.0.2.1' AS ip_address",
        "'20040101000000' AS date",
        "'text/html' AS content_type",
        r"concat('HTTP/1.1 200 OK\r\n\r\n', html) AS content",
    )
    arc_path = new_scratch_path(spark)
    warc_path = new_scratch_path(spark)
    write_arc(captures_df, arc_path, lit(2))
    convert_arc(spark, arc_path, warc_path)
    return read_warc(spark, warc_path).select(
        "record_type", "payload_digest", "payload_bytes"
    )


JOBS = [
    jobs.toxicity_scores,
    jobs.embedding_duplicates,
    jobs.bpe_round_trip,
    jobs.token_counts,
    converted_archives,
    jobs.exact_duplicates,
    jobs.repeated_passages,
    jobs.packed_tokens,
    jobs.source_mix,
    jobs.near_duplicates,
]


def inject_task_failures():
    """Return a patch that fails each Python task's first attempt after its first output batch."""
    original_typed = tasks._typed

    def failing_typed(compute, schema):
        def run(batches):
            for columns in compute(batches):
                yield columns
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("The task was lost")

        return original_typed(run, schema)

    return patch.object(tasks, "_typed", failing_typed)


@contextmanager
def vanishing_shuffles(spark):
    """Simulate executor loss by dropping all shuffle output, with exponential backoff so jobs can finish."""
    stop_event = Event()
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def drop_shuffle_outputs():
        delay_sec = 0.5
        while not stop_event.wait(delay_sec):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
            delay_sec *= 1.5

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def rows_despite_losses(job, input_dir):
    spark = build_session("lakeloom-recovery", "local[4,4]", RETRY_SETTINGS)
    spark.sparkContext.setLogLevel("OFF")
    with inject_task_failures(), vanishing_shuffles(spark):
        try:
            return list(map(tuple, job(spark, input_dir).collect()))
        except Exception as error:
            # Spark exceptions hold JVM objects, which cannot be pickled across processes.
            raise RuntimeError(str(error)) from None


@pytest.fixture(scope="module")
def other_process():
    """Yield a one-process pool: the shared session never retries tasks, and a process can have only one session."""
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool


@pytest.mark.parametrize("job", JOBS)
def test_results_unchanged_after_task_failures_and_shuffle_loss(
    spark, other_process, sample_dir, job
):
    async_result = other_process.apply_async(rows_despite_losses, (job, sample_dir))
    expected = job(spark, sample_dir).collect()
    assert expected and to_multiset(async_result.get(timeout=600)) == to_multiset(
        expected
    )
