"""Jobs that parse, reformat and shift the partition values in sources and run records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from lakeloom.functions import partition_values, specs
from lakeloom.functions.dates import MIN_BUSINESS_YEAR, calendar_attributes
from lakeloom.functions.layouts import PARTITION_PATTERNS, VARIABLE_PATTERNS
from lakeloom.jobs.common import DAILY
from lakeloom.operators.lineage import explode_sources
from lakeloom.sources.inputs import read_input


def format_partition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format every reported partition value in each standard layout; non-dates pass through unchanged."""
    value = col("partition_value")
    return (
        read_input(spark, input_dir, "partition_results")
        .select("run_id", "seq", value)
        .distinct()
        .withColumn("parsed", partition_values.parse_partition_date(value))
        .withColumns(
            partition_values.format_date_variants(
                col("parsed"), PARTITION_PATTERNS, value
            )
        )
        .drop("parsed")
    )


def expand_date_variables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the six template variables from each delivery date, ignoring its separators."""
    raw_value = col("raw_value")
    return (
        read_input(spark, input_dir, "logistica")
        .select("entrega_id", col("data").alias("raw_value"))
        .withColumn("parsed", partition_values.date_from_digits(raw_value))
        .withColumns(
            partition_values.format_date_variants(
                col("parsed"), VARIABLE_PATTERNS, raw_value
            )
        )
        .drop("parsed")
    )


def shift_partition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shift each single-key source partition in the run records back by the source's lag."""
    spec = col("partition_spec")
    shifted_value = partition_values.shift_partition(
        col("partition_value"), col("layout"), col("lag_applied")
    )
    return (
        explode_sources(read_input(spark, input_dir, "run_records"))
        .filter(spec.contains("=") & ~spec.contains("/"))
        .select(
            "run_id",
            "ordinal",
            specs.segment_key(spec).alias("layout"),
            specs.segment_value(spec).alias("partition_value"),
            "lag_applied",
        )
        .withColumn("shifted_value", shifted_value)
    )


def shift_composite(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shift each year/month/day source partition in the run records back by the source's lag."""
    spec = col("partition_spec")
    return (
        explode_sources(read_input(spark, input_dir, "run_records"))
        .filter(partition_values.find_last_segment(spec, "year") != "")
        .withColumn(
            "shifted_spec", partition_values.shift_composite(spec, col("lag_applied"))
        )
    )


def order_date_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all orders with calendar attributes, sorted by ascending order date with nulls last."""
    return (
        read_input(spark, input_dir, "pedidos")
        .withColumn("order_date", DAILY.period(MIN_BUSINESS_YEAR))
        # The extra sort keys let Spark split a skewed date across several tasks.
        .orderBy(asc_nulls_last("order_date"), "pedido_id", "ingested_at")
        .select("pedido_id", "anomesdia", "order_date")
        .withColumns(calendar_attributes(col("order_date")))
    )
