"""Resample sources to target weights by entropy balancing (Hainmueller, 2012), in pure Spark SQL.

We solve for the per-document sampling rates closest to 1 in relative entropy, subject to a cap and
to constraints on the sampled word counts. With one constraint per source, a downsampled source
would lose its long documents first. Each size band within a source therefore has its own
constraint, which preserves the band's share of the source's words.

The rates have the form ``min(cap, exp(tilt * size))``, with one dual variable ``tilt`` per
constraint. The dual is convex, and its gradient and diagonal Hessian are sums over documents, so
Newton's method solves it with one aggregation per iteration over a histogram of sizes.

The integer part of a rate gives a document's base copy count. For the fractional part, each
document draws a priority based on its odds (Pareto sampling), and documents get one extra copy in
priority order until the source is as close as possible to its target. If the error exceeds 1%, the
selection of large documents is fixed and small documents make up the difference. A source thus
misses its target by at most half a document, and usually a small one.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tickertrail.llm.frames import pack_rows, unpack_rows
from tickertrail.llm.words import WORD_PATTERN
from tickertrail.operators.joins import salted_join
from tickertrail.operators.running import (
    with_running_aggregates,
    running_count,
    running_sum,
)
from tickertrail.sources.scratch import materialize, release_materialized

MAX_COPIES = 3
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200
# A document is large if its size exceeds this fraction of its source's target.
_LARGE_DOC_FRACTION = 0.05
# Accepted error relative to the target. Correcting less is not worth distorting the band shares.
_TARGET_TOLERANCE = 0.01
_BAND_KEY = ["stratum", "band"]

WeightsFn = Callable[[DataFrame], DataFrame]


def weights_from_table(weights: DataFrame) -> WeightsFn:
    """Look up weights in a table of ``source`` and ``weight``. Unlisted sources have zero weight."""
    source_weights = weights.groupBy(_source_join_key().alias("stratum")).agg(
        F.max("weight").alias("weight")
    )
    return lambda sources: sources.join(source_weights, "stratum", "left")


def round_robin_weights(cycle: Sequence[float]) -> WeightsFn:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.col("stratum.source").asc_nulls_last()
        partitioned = materialize(
            sources.orderBy(order).withColumn("range", spark_partition_id())
        )
        ranked = with_running_aggregates(
            partitioned, [], F.col("range"), [order], place=running_count()
        )
        return ranked.withColumn(
            "weight", lit(list(cycle))[F.col("place") % len(cycle)]
        )

    return assign_weights


def plan_mix(
    docs: DataFrame, weights: WeightsFn, max_copies: int = MAX_COPIES, seed: int = 0
) -> DataFrame:
    """Compute the sampling rate and copy count for each row of ``docs``.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.
    Sizes are word counts. The corpus's total word count is allocated to sources by weight. Each
    target is capped at ``max_copies`` times the source's size, and the excess is redistributed to
    the other sources.

    A null source is treated as its own source. A null or blank text has size 0 and gets one copy.
    Random draws are hashes of id, size and ``seed``, so reruns and duplicate rows get the same
    result; ids may be null. Long texts are not truncated, other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    sizes = materialize(docs.select(*_doc_size_columns()))
    return _with_copy_counts(
        sizes, _fit_sampling_params(sizes, weights, max_copies, seed), max_copies, seed
    ).select(
        "doc_id", "stratum.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(
    docs: DataFrame, weights: WeightsFn, max_copies: int = MAX_COPIES, seed: int = 0
) -> DataFrame:
    """Repeat each row of ``docs`` by its `plan_mix` copy count, adding a zero-based ``copy`` index.

    An existing ``copy`` column is overwritten. The texts are not shuffled unless there are too many
    sources to broadcast.
    """
    sizes = materialize(docs.select(*_doc_size_columns()))
    sampling_params = _fit_sampling_params(sizes, weights, max_copies, seed)
    release_materialized(sizes)
    rows = _with_copy_counts(
        pack_rows(docs, *_doc_size_columns()), sampling_params, max_copies, seed
    )
    copy_indices = F.slice(lit(list(range(max_copies))), 1, F.col("copies").cast("int"))
    return unpack_rows(
        rows.withColumn("copy", explode(copy_indices)), copy=F.col("copy")
    )


def _source_join_key() -> Column:
    """Wrap the source in a null-safe join key. Structs compare equal even with null fields."""
    return struct(F.col("source").cast("string").alias("source"))


def _doc_size_columns() -> list[Column]:
    size = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("bigint")
    return [
        F.col("doc_id").cast("bigint"),
        _source_join_key().alias("stratum"),
        size.alias("size"),
    ]


def _with_size_band(df: DataFrame) -> DataFrame:
    """Add a ``band`` column that buckets ``size`` by powers of two."""
    return df.withColumn("band", length(F.bin("size")))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _fit_sampling_params(
    sizes: DataFrame, weights: WeightsFn, cap: int, seed: int
) -> DataFrame:
    """Return the ``tilt`` per source and band, with the source's size, target and priority cutoffs."""
    if cap < 1:
        raise ValueError("max_copies must be at least 1")
    totals = F.sum("size").alias("words"), count("*").alias("docs")
    histogram = materialize(
        _with_size_band(sizes.groupBy("stratum", "size").agg(*totals))
    )
    sources = materialize(
        histogram.groupBy("stratum").agg(F.sum("words").alias("source_size"))
    )
    targets = _allocate_targets(weights(sources), cap).drop("weight")
    bands = histogram.groupBy(*_BAND_KEY).agg(F.sum("words").alias("band_size"))
    tilts = _solve_dual(histogram, bands.join(targets, "stratum"), cap)
    band_params = tilts.select(*_BAND_KEY, "tilt").join(targets, "stratum")
    cutoffs = _compute_priority_cutoffs(sizes, tilts, targets, cap, seed)
    sampling_params = materialize(
        band_params.join(cutoffs, "stratum", "left").hint("rebalance")
    )
    release_materialized(histogram, sources, tilts)
    return sampling_params


def _allocate_targets(weighted_sources: DataFrame, cap: int) -> DataFrame:
    """Allocate all words to sources by water-filling: in proportion to weight, up to each cap."""
    weight = greatest(nanvl(F.col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = materialize(
        weighted_sources.select("stratum", "source_size", weight.alias("weight"))
    )
    max_words = cap * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * F.col("weight") > max_words
        remaining_words, weight = sources.agg(
            F.sum(F.col("source_size") - when(is_capped, max_words).otherwise(0)),
            _deterministic_sum(when(~is_capped, F.col("weight"))),
        ).first()
        if not weight or remaining_words / weight <= words_per_weight:
            return sources.withColumn(
                "target", least(words_per_weight * F.col("weight"), max_words)
            )
        words_per_weight = remaining_words / weight


def _sampling_rate(cap: int) -> Column:
    capped_rate = least(exp(F.col("tilt") * F.col("size")), lit(float(cap)))
    return when(F.col("size") > 0, capped_rate).otherwise(1.0)


def _solve_dual(histogram: DataFrame, bands: DataFrame, cap: int) -> DataFrame:
    """Run Newton's method on all bands at once, using bisection if a step leaves its bracket."""
    target_ratio = coalesce(try_divide("target", "source_size"), lit(1.0))
    # At these tilts even a one-word document has a rate of 0 or the cap, respectively.
    min_tilt = lit(-750.0)
    max_tilt = lit(math.log(cap) + 1)
    band_midpoint = 0.75 * F.pow(lit(2), "band")
    initial_tilt = when(target_ratio >= cap, max_tilt).when(target_ratio == 0, min_tilt)
    fixed_columns = [*_BAND_KEY, "target"]
    state = materialize(
        bands.select(
            *_BAND_KEY,
            (target_ratio * F.col("band_size")).alias("target"),
            initial_tilt.otherwise(log(target_ratio) / band_midpoint).alias("tilt"),
            (least(log(target_ratio), lit(0.0)) - 1).alias("low"),
            max_tilt.alias("high"),
        )
    )

    target = F.col("target")
    tilt = F.col("tilt")
    words = F.col("words")
    rate = _sampling_rate(cap)
    expected = F.col("expected")
    is_converged = F.abs(expected - target) <= _TOLERANCE * greatest(target, lit(1.0))
    low = when(expected < target, tilt).otherwise(F.col("low"))
    high = when(expected > target, tilt).otherwise(F.col("high"))
    # Take the Newton step on the log of the constraint, which is nearly linear in the tilt.
    newton_tilt = tilt + try_divide(
        log(try_divide(target, expected)) * expected, "curvature"
    )
    next_tilt = when(is_converged, tilt).when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    )
    for _ in range(_MAX_ITERATIONS):
        moments = (
            histogram.join(state, _BAND_KEY)
            .groupBy(*fixed_columns, "tilt", "low", "high")
            .agg(
                _deterministic_sum(words * rate).alias("expected"),
                _deterministic_sum(
                    when(rate < cap, words * rate * F.col("size"))
                ).alias("curvature"),
                F.sum(words * floor(rate)).alias("whole_words"),
                F.sum("docs").alias("n_docs"),
            )
        )
        observation = Observation()
        next_state = moments.observe(
            observation, count_if(~is_converged).alias("unsolved")
        ).select(
            *fixed_columns,
            "whole_words",
            "n_docs",
            next_tilt.otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"),
            high.alias("high"),
        )
        previous_state = state
        state = materialize(next_state)
        release_materialized(previous_state)
        if not observation.get.get("unsolved"):
            return state
    raise ArithmeticError(f"the mix did not converge in {_MAX_ITERATIONS} steps")


def _sampling_priority(seed: int) -> Column:
    """Return logit(uniform draw) - logit(fractional rate), or null if the rate is an integer."""
    draw = (shiftrightunsigned(xxhash64("doc_id", "size", lit(seed)), 12) + 0.5) / 2**52
    fraction = F.col("rate") - floor("rate")
    return log(draw / (1 - draw)) - log(fraction / (1 - fraction))


def _is_large_doc() -> Column:
    return F.col("size") > _LARGE_DOC_FRACTION * F.col("target")


def _compute_priority_cutoffs(
    sizes: DataFrame, tilts: DataFrame, targets: DataFrame, cap: int, seed: int
) -> DataFrame:
    """Compute each source's priority cutoffs for an extra copy of large and of small documents."""
    source_totals = tilts.groupBy("stratum").agg(
        *[F.sum(col).alias(col) for col in ("n_docs", "whole_words")]
    )
    band_params = (
        tilts.select(*_BAND_KEY, "tilt")
        .join(source_totals, "stratum")
        .join(targets, "stratum")
    )
    doc_rates = salted_join(
        _with_size_band(sizes), band_params, _BAND_KEY, ["doc_id"]
    ).withColumns(
        {"rate": _sampling_rate(cap), "needed": F.col("target") - F.col("whole_words")}
    )
    candidates = (
        doc_rates.groupBy(
            "stratum",
            "n_docs",
            "target",
            "needed",
            _sampling_priority(seed).alias("priority"),
        )
        .agg(
            F.sum("size").alias("words"),
            F.sum(when(_is_large_doc(), 0).otherwise(F.col("size"))).alias("fine"),
        )
        .filter(F.col("priority").isNotNull())
    )
    # The probability density of priorities is at most 1/4, so a bucket holds at most about
    # sqrt(n_docs) documents, and each source has a small multiple of sqrt(n_docs) buckets.
    bucket = floor(F.col("priority") * sqrt("n_docs") / 4)
    words = F.col("words")
    small_doc_words = F.col("fine")
    running_sums = {
        "before": running_sum(words),
        "fine_before": running_sum(small_doc_words),
    }
    candidates = materialize(
        with_running_aggregates(
            candidates, ["stratum"], bucket, ["priority"], **running_sums
        )
    )

    selected = candidates.filter(F.col("before") + words / 2 <= F.col("needed"))
    initial_cutoffs = selected.groupBy("stratum").agg(
        F.max("priority").alias("last_bulky"),
        F.sum(words - small_doc_words).alias("bulky_words"),
        (
            F.abs(F.max("needed") - F.sum(words)) <= _TARGET_TOLERANCE * F.max("target")
        ).alias("near"),
    )
    within_budget = zeroifnull("bulky_words") + F.col(
        "fine_before"
    ) + small_doc_words / 2 <= F.col("needed")
    small_doc_cutoff = when(F.col("near"), F.col("last_bulky")).when(
        within_budget, F.col("priority")
    )
    return (
        salted_join(candidates, initial_cutoffs, ["stratum"], ["priority"], "left")
        .groupBy("stratum", "last_bulky")
        .agg(F.max(small_doc_cutoff).alias("last_fine"))
    )


def _with_copy_counts(
    df: DataFrame, sampling_params: DataFrame, cap: int, seed: int
) -> DataFrame:
    doc_rates = salted_join(
        _with_size_band(df), sampling_params, _BAND_KEY, ["doc_id"]
    ).withColumn("rate", _sampling_rate(cap))
    cutoff = when(_is_large_doc(), F.col("last_bulky")).otherwise(F.col("last_fine"))
    extra_copy = when(_sampling_priority(seed) <= cutoff, 1).otherwise(0)
    return doc_rates.withColumn("copies", floor("rate") + extra_copy)
