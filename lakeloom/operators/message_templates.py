"""Template mining for log messages.

Messages are grouped by shape: their token count and first token. Within a shape, a position is a
template constant if nearly every message has the same token there, and a parameter if it takes many
values. This applies frequent-word clustering (Vaarandi, IPOM 2003) to the partitions used by Drain
(He et al., ICWS 2017). It needs only counts and avoids pairwise message comparisons.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    posexplode,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from lakeloom.functions.dates import timestamp_ntz_literal
from lakeloom.functions.logs import is_error
from lakeloom.operators.joins import splittable_join
from lakeloom.sources.scratch import materialise

PARAMETER = "<*>"


def learn_templates(
    log_events: DataFrame, new_since: date, min_variants: int = 3
) -> DataFrame:
    """Return one row per template, with counts, an example and whether it is new as of `new_since`.

    A token position is a parameter if it has at least `min_variants` distinct tokens, or if
    any message has a number in that position.
    """
    masked_messages = materialise(
        log_events.filter(col("message").isNotNull())
        .groupBy(_mask_message(col("message")).alias("wording"))
        .agg(
            count("*").alias("event_count"),
            count_if(is_error(col("log_level"))).alias("error_count"),
            F.min("written_at").alias("first_seen"),
            F.max("written_at").alias("last_seen"),
            F.min("message").alias("example"),
        )
        .withColumn("words", split("wording", " "))
        .withColumn("shape", concat_ws(" ", size("words"), col("words")[0]))
    )
    variable_positions = (
        masked_messages.select("shape", posexplode("words").alias("place", "word"))
        .distinct()
        .groupBy("shape", "place")
        .agg(
            count("*").alias("variants"),
            bool_or(col("word") == PARAMETER).alias("masked"),
        )
        .filter(col("variants") >= when(col("masked"), 2).otherwise(min_variants))
        .groupBy("shape")
        .agg(collect_set("place").alias("places"))
    )
    # If most positions vary, the shape groups unrelated messages rather than a single template.
    parameter_positions = when(2 * size("places") <= size("words"), col("places"))
    template_tokens = transform(
        "words",
        lambda token, index: when(
            array_contains(parameter_positions, index), PARAMETER
        ).otherwise(token),
    )
    return (
        splittable_join(masked_messages, variable_positions, ["shape"], "left")
        .groupBy(array_join(template_tokens, " ").alias("template"))
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("error_count").alias("error_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            (F.min("first_seen") >= timestamp_ntz_literal(new_since)).alias("is_new"),
            F.min("example").alias("example"),
        )
    )


def _mask_message(message: Column) -> Column:
    """Mask tokens that contain digits, deduplicate lines and collapse the message to a single line."""
    masked = regexp_replace(message, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", PARAMETER)
    single_line = array_join(array_distinct(split(masked, "\n")), " ")
    return trim(regexp_replace(single_line, r"\s+", " "))
