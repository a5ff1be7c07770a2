"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. The rates minimise relative entropy
from a uniform rate of 1, subject to each source meeting its target word count. The solution is an
exponential tilt,

    rate = min(max_copies, exp(source_multiplier * size ** tilt)),

and Newton's method finds the multipliers on the convex dual, running one aggregation per iteration.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    expr,
    floor,
    lit,
    log,
    log1p,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lakeloom.functions.common import quote_name
from lakeloom.llm.batches import Words, split_batches
from lakeloom.llm.corpus import deduplicate_by_id, broadcast_if_small, select_texts
from lakeloom.llm.tasks import map_batches
from lakeloom.operators.frames import create_small_dataframe
from lakeloom.operators.ordered import with_running_aggregates
from lakeloom.sources.scratch import keeps_only_result, materialise

type Source = str | None

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


@keeps_only_result
def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    scale: float = 1.0,
    max_copies: int = 2,
    tilt: float = 1.0,
    seed: int = 0,
    max_sources: int = 200_000,
) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, rate, copies, taken) for every document.

    Sizes are word counts. A budget of `scale` times the total word count is split across sources by
    `weights`: either a mapping, where missing sources have weight 0, or a sequence cycled over the sources
    in code point order. A source's total `taken` is within half a document of its `target`, and results
    are deterministic. With `tilt` 1, long documents are reweighted most, so the fewest documents change;
    with 0, all words are weighted equally and each source keeps its length distribution. Raises
    ValueError if there are more than `max_sources` sources.

    A null source is treated as its own source and sorts last. Null and blank texts have size 0 and are
    kept once. Ties are broken by id. Rows with a null id are dropped, rows are deduplicated by id, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if scale < 0 or max_copies < 1 or tilt < 0:
        raise ValueError(
            "Scale and tilt cannot be negative, and max_copies is at least 1"
        )
    unique_docs = deduplicate_by_id(
        select_texts(docs, "source").withColumn("source", col("source").cast("string"))
    )
    doc_sizes = materialise(
        map_batches(unique_docs, _sizes, "doc_id long, source string, size long")
    )
    histogram = materialise(doc_sizes.groupBy("source", "size").count())
    source_sizes = dict(
        histogram.groupBy("source")
        .agg(F.sum(expr("size * count")))
        .take(max_sources + 1)
    )
    if len(source_sizes) > max_sources:
        raise ValueError(f"There are more than {max_sources} sources")

    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    solver = _DualSolver(
        source_sizes,
        source_targets(source_sizes, weights, scale, max_copies),
        max_copies,
        tilt,
    )
    solver.solve(histogram)
    return _round_copy_counts(solver.with_rates(doc_sizes), seed).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        expr("copies * size AS taken"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document according to its `copies` in the mix, preserving its id and all other columns."""
    rows = deduplicate_by_id(docs).select(
        "doc_id", struct(*map(quote_name, docs.columns)).alias("row")
    )
    copy_overrides = broadcast_if_small(
        mix.filter("copies <> 1").select("doc_id", "copies")
    )
    return rows.join(copy_overrides, "doc_id", "left").selectExpr(
        "inline(array_repeat(row, coalesce(copies, 1)))"
    )


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    scale: float,
    max_copies: int,
) -> dict[Source, float]:
    """Compute each source's target word count, redistributing any excess over `max_copies` by weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative")
    shares = {name: Fraction(weights[name]) for name in sizes if weights.get(name)}
    budget = Fraction(scale) * sum(sizes.values())
    total_weight = sum(shares.values())
    targets = dict.fromkeys(sizes, 0.0)
    for name in sorted(shares, key=lambda name: sizes[name] / shares[name]):
        target = min(budget * shares[name] / total_weight, max_copies * sizes[name])
        targets[name], budget, total_weight = (
            float(target),
            budget - target,
            total_weight - shares[name],
        )
    return targets


def _sizes(batches):
    for batch in split_batches(batches):
        yield batch["doc_id"], batch["source"], np.diff(
            Words.of(batch["text"]).text_bounds
        )


class _DualSolver:
    """Solves for one Lagrange multiplier per source. Sources are disjoint, so the dual's Hessian is diagonal."""

    def __init__(
        self,
        sizes: Mapping[Source, int],
        targets: Mapping[Source, float],
        max_copies: int,
        tilt: float,
    ) -> None:
        self._sizes, self._max_copies = sizes, max_copies
        self._feature = when(col("size") > 0, F.pow("size", tilt)).otherwise(0.0)
        self._targets = np.array([targets[name] for name in sizes])
        self._multipliers, self._unplaced = np.zeros((2, len(sizes)))

    def with_rates(self, df: DataFrame) -> DataFrame:
        """Join per-source statistics onto (source, size) rows and add the sampling `rate`."""
        source_stats = (
            self._sizes.values(),
            self._targets,
            self._multipliers,
            self._unplaced,
        )
        sources = create_small_dataframe(
            df.sparkSession,
            zip(range(len(self._sizes)), self._sizes, *source_stats),
            "number int, name string, source_size long, target double, multiplier double, unplaced double",
        )
        exponent = col("multiplier") * self._feature
        rate = when(exponent < math.log(self._max_copies), exp(exponent)).otherwise(
            self._max_copies
        )
        return df.join(broadcast(sources), expr("source <=> name")).withColumn(
            "rate", rate
        )

    def solve(self, histogram: DataFrame) -> None:
        """Run Newton's method on counts by (source, size), bisecting whenever a step would leave the bracket."""
        sizes = np.array(list(self._sizes.values()), float)
        # Features are at least 1, so each multiplier lies between 0 and the solution for a feature of 1.
        bound = np.log(
            np.maximum(self._targets / np.maximum(sizes, 1), np.finfo(float).tiny)
        )
        low = np.minimum(bound, 0)
        high = np.maximum(bound, 0)
        at_limit = (self._targets == 0) | (self._targets >= self._max_copies * sizes)
        self._multipliers = np.where(at_limit, 2 * bound, 0)
        for _ in range(_MAX_ITERATIONS):
            expected, curvature, allocated = self._moments(histogram)
            self._unplaced, gradient = (
                self._targets - allocated,
                expected - self._targets,
            )
            unconverged = np.abs(gradient) > _TOLERANCE * np.maximum(self._targets, 1)
            if not unconverged.any():
                return
            low = np.where(gradient < 0, self._multipliers, low)
            high = np.where(gradient > 0, self._multipliers, high)
            newton = self._multipliers - gradient / np.maximum(curvature, 1e-100)
            updated = np.where(
                (low < newton) & (newton <= high), newton, (low + high) / 2
            )
            self._multipliers = np.where(unconverged, updated, self._multipliers)
        raise ArithmeticError(f"The rates did not converge in {_MAX_ITERATIONS} steps")

    def _moments(self, histogram: DataFrame) -> np.ndarray:
        """Return each source's expected word count, its derivative, and the word count with rates rounded down."""
        word_count = col("size") * col("count")
        rate = col("rate")
        slope = when(rate < self._max_copies, rate * self._feature).otherwise(0.0)
        sums = (F.sum(word_count * factor) for factor in (rate, slope, floor(rate)))
        rows = self.with_rates(histogram).groupBy("number").agg(*sums).collect()
        return np.array(sorted(rows), float).reshape(-1, 4).T[1:]


def _round_copy_counts(rates_df: DataFrame, seed: int) -> DataFrame:
    """Round rates down, then add one copy for the documents ranked first by Pareto sampling (Rosen, 1997).

    A document's inclusion probability is approximately the fractional part of its rate. Documents are selected
    until their source reaches its target, so rounding error does not accumulate as with independent draws.
    """
    base_copies, size = floor("rate"), col("size")
    fraction = col("rate") - base_copies
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / (1 << 52)
    key = when(
        fraction > 0, log(uniform / (1 - uniform)) - log(fraction) + log1p(-fraction)
    )
    eligible = when(fraction > 0, size).otherwise(0)
    ranked = with_running_aggregates(
        rates_df.withColumn("turn", key),
        "number",
        ["turn", "doc_id"],
        {"ahead": eligible},
    )
    round_up = (fraction > 0) & (col("ahead") + size / 2 <= col("unplaced"))
    return ranked.withColumn("copies", (base_copies + round_up.cast("int")).cast("int"))
