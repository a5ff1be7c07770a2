"""Example-based and property-based tests for partition values and load windows."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lakeloom import Layout, LoadJob, LoadWindow
from lakeloom.errors import InvalidJob
from lakeloom.functions import partition_values as values
from lakeloom.functions import specs
from lakeloom.functions.specs import classify_key_types, spec_sort_key
from lakeloom.operators import definitions, windows
from lakeloom.operators.frames import create_small_dataframe
from lakeloom.sources.inputs import read_input
from tests.support import to_multiset

ARGUMENTS = {
    "ROOT": "/lake",
    "DB": " Shop ",
    "TABLE_NAME": "Sales",
    "REGION_NAME": "north",
    "PARTITION_NAME": "AnoMesDia",
    "PATH_SQL_ORIGEM": "/sql/sales",
}


def assert_expression_matches_examples(spark, schema, expression, examples):
    df = create_small_dataframe(spark, examples, f"{schema}, expected string")
    assert to_multiset(df.withColumn("expected", expression)) == to_multiset(examples)


@pytest.mark.parametrize(
    ("layout", "examples"),
    [
        (
            "anomesdia",
            [("2024-3-10", "20240310"), ("2024-03", "2024-03"), (None, None)],
        ),
        ("data", [(" 202403 ", "2024-03-01"), ("20240230", "20240230")]),
        ("ANOMES", [("20240310123000", "202403"), ("retail", "retail")]),
        ("mes", [("20240310", "03"), ("2024031", "2024031")]),
        ("other", [("20240310", "2024-03-10")]),
    ],
)
def test_values_are_formatted_for_layout_or_left_unchanged(spark, layout, examples):
    assert_expression_matches_examples(
        spark, "value string", values.format_partition(col("value"), layout), examples
    )


def test_single_keys_shift_by_unit_inferred_from_key_name(spark):
    shifted = values.shift_partition(col("value"), col("key"), col("lag"))
    examples = [
        ("20240301", "anomesdia", 1, "20240229"),
        ("2024-1-1", "DATA_REF", 1, "2023-12-31"),
        ("2024-1-1", "data", 0, "2024-1-1"),
        ("2024-01", "anomes", 2, "2023-11"),
        ("2024", "year", -1, "2025"),
        ("9999", "ano", -1, "9999"),
        ("20240301", "anomesdia", 2**31 - 1, "20240301"),
        ("20240301", "string", 1, "20240301"),
    ]
    assert_expression_matches_examples(
        spark, "value string, key string, lag int", shifted, examples
    )


def test_composite_keys_shift_by_finest_grain(spark):
    examples = [
        ("year=2024/month=3/day=1", 1, "year=2024/month=02/day=29"),
        ("Month=01/region=x/Year=2024", 1, "Year=2023/Month=12"),
        ("year=2024/day=5", -1, "year=2025"),
        ("year=2024/month=13", 1, "year=2024/month=13"),
        ("year=2024/month=1", -(2**31), "year=2024/month=1"),
    ]
    shifted = values.shift_composite(col("spec"), col("lag"))
    assert_expression_matches_examples(spark, "spec string, lag int", shifted, examples)


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.dates(date(1500, 1, 1), date(9000, 1, 1)), st.integers(-400, 400)),
        min_size=40,
    )
)
def test_shift_round_trip_returns_original_value(spark, cases):
    def round_trip(shift_fn):
        shifted_df = df.withColumn("value", shift_fn(col("value"), col("lag")))
        return shifted_df.withColumn("value", shift_fn(col("value"), -col("lag")))

    schema = "value string, key string, lag int"
    keys = ("anomesdia", "data", "anomes", "ano")
    single_key_rows = [
        (*Layout.of(key).values(day), key, lag) for day, lag in cases for key in keys
    ]
    df = create_small_dataframe(spark, single_key_rows, schema)
    assert to_multiset(
        round_trip(lambda v, lag: values.shift_partition(v, col("key"), lag))
    ) == to_multiset(single_key_rows)
    composite_key_rows = [
        (f"{day:year=%Y/month=%m/day=%d}", None, lag) for day, lag in cases
    ]
    df = create_small_dataframe(spark, composite_key_rows, schema)
    assert to_multiset(round_trip(values.shift_composite)) == to_multiset(
        composite_key_rows
    )


@pytest.mark.parametrize(
    ("key_types", "candidates", "greatest"),
    [
        (["int"], ["k=9", "k=10", "k=x"], "k=10"),
        (["string"], ["k=9", "k=10", "k=null", f"k={specs.NULL_PARTITION}"], "k=9"),
        (["DOUBLE"], ["k=-0.5", "k=-2", "k="], "k=-0.5"),
        (["int", "int"], ["a=2023/b=12", "a=2024/b=1", "a=2024"], "a=2024/b=1"),
    ],
)
def test_latest_partition_respects_declared_key_types(
    spark, key_types, candidates, greatest
):
    specs_df = create_small_dataframe(spark, zip(candidates), "spec string")
    sort_key = specs.spec_sort_key(
        col("spec"), specs.classify_key_types(lit(key_types))
    )
    assert specs_df.orderBy(sort_key.desc()).first().spec == greatest


@pytest.mark.parametrize(
    ("key", "window", "partitions"),
    [
        ("anomesdia", LoadWindow(), ["20260301"]),
        ("anomesdia", LoadWindow(lag=1, reprocess_range=1), ["20260227", "20260228"]),
        ("anomesdia", LoadWindow(reprocess_range=-1), []),
        ("anomes", LoadWindow(1, 2, cutoff_day=1), ["202512", "202601", "202602"]),
        ("anomes", LoadWindow(1, 2, cutoff_day=15), ["202602"]),
        ("ano", LoadWindow(reprocess_range=2), ["2024", "2025", "2026"]),
        (
            "anomes",
            LoadWindow(5, start=date(2024, 1, 31), end=date(2024, 2, 1)),
            ["202401", "202402"],
        ),
        ("anomes", LoadWindow(start=date(2024, 1, 31), end=date(2024, 1, 1)), []),
    ],
)
def test_window_partitions_as_of_march_first(key, window, partitions):
    layout = Layout.of(key)
    periods = window.periods(layout.grain, date(2026, 3, 1))
    assert [
        value for period in periods for value in layout.values(period)
    ] == partitions


def test_job_window_from_arguments_matches_preview(spark, awkward_dir):
    as_of = date(2024, 3, 1)
    configs_df = read_input(spark, awkward_dir, "job_configs").filter(
        "partition_name <> 'year'"
    )
    job_partitions = []
    for config in configs_df.collect():
        arguments = (
            config.asDict() | ARGUMENTS | {"PARTITION_NAME": config.partition_name}
        )
        try:
            job = LoadJob.from_arguments(arguments | {"job_id": None})
        except InvalidJob:
            continue
        periods = job.window.periods(job.layout.grain, as_of)
        job_partitions += [
            (config.job_id, *job.layout.values(period)) for period in periods
        ]
    preview_df = windows.periods(
        windows.effective_windows(definitions.normalise_jobs(configs_df), lit(as_of))
    )
    assert job_partitions and to_multiset(
        preview_df.select("job_id", "partition_value")
    ) == to_multiset(job_partitions)


def test_job_arguments_are_parsed_and_normalised():
    window_arguments = {
        "REPROCESSAMENTO": "False",
        "RANGE_REPROCESSAMENTO": "7",
        "DEFASAGEM": "2",
    }
    job = LoadJob.from_arguments(
        ARGUMENTS | window_arguments | {"source_lags": "A.b=1, c.d=-2"}
    )
    assert (job.target.table, job.layout.keys) == ("shop.sales", ("anomesdia",))
    assert job.window == LoadWindow(lag=2)
    assert job.source_lags == {"a.b": 1, "c.d": -2}


@pytest.mark.parametrize(
    "change",
    [
        {"DB": " "},
        {"TABLE_NAME": "../elsewhere"},
        {"PATH_SQL_ORIGEM": None},
        {"DEFASAGEM": "soon"},
        {"DT_INI": "202401"},
        {"DT_INI": "20240230", "DT_FIM": "202403"},
        {"DEFASAGEN": "1"},
        {"BATCH_SIZE": "0"},
        {"PARTITION_NAME": "region,anomesdia"},
    ],
)
def test_rejects_invalid_job_arguments(change):
    with pytest.raises(InvalidJob):
        LoadJob.from_arguments(ARGUMENTS | change)


def test_decimal_keys_sort_without_precision_loss(spark):
    numbers = "-100000000000000001 -99999999999999999 -1.51 -01.50 -0.05 0.00 +0.05 0.5 9 10 10.01".split()
    numbers += ["99999999999999999", "100000000000000001"]
    specs_df = create_small_dataframe(
        spark, [(f"k={number}",) for number in reversed(["x", *numbers])], "spec string"
    )
    sort_key = spec_sort_key(col("spec"), classify_key_types(lit(["decimal(38,2)"])))
    assert [spec[2:] for [spec] in specs_df.orderBy(sort_key).collect()] == [
        "x",
        *numbers,
    ]
