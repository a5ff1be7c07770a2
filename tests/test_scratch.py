"""Tests for checkpoint directory resolution and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest

from lakeloom.errors import UnsafeLocation
from lakeloom.sources import files
from lakeloom.sources.scratch import (
    CHECKPOINT_SETTING,
    keeps_only_result,
    materialise_and_count,
    get_checkpoint_dir,
)


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )


def test_only_local_session_falls_back_to_local_checkpoint_dir():
    local_session = make_stub_session("local[8]", {})
    assert get_checkpoint_dir(local_session) == local_session.sparkContext.folder
    with pytest.raises(UnsafeLocation):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_materialised_dataframe_is_written_to_checkpoint_dir(spark):
    materialised_df, count = materialise_and_count(spark.range(5))
    assert count == materialised_df.count() == 5
    checkpoint_dir = files.qualify_path(spark, get_checkpoint_dir(spark))
    assert all(
        files.qualify_path(spark, file).startswith(checkpoint_dir)
        for file in materialised_df.inputFiles()
    )


def test_keeps_only_result_deletes_intermediate_files(spark):
    intermediate_files = []

    @keeps_only_result
    def duplicate_rows(df):
        materialised_df, _ = materialise_and_count(df)
        intermediate_files.extend(materialised_df.inputFiles())
        return materialised_df.union(materialised_df)

    assert duplicate_rows(spark.range(5)).count() == 10
    assert intermediate_files and not any(
        files.exists(spark, file) for file in intermediate_files
    )
