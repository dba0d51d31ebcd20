"""Curriculum-based source mixing, with source weights that vary over the course of training.

A schedule is a piecewise linear function defined by a source's weights at evenly spaced times
from the start of training to the end. Its integral is the source's overall weight, which sets its
target. The integral up to a given time is the source's cumulative demand; a document is scheduled
when that demand reaches its midpoint in the source's queue. When a long document straddles the
target, the source's shortest documents are used to make up the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.columns import let, nest_row, unnest_row, text_or_empty, word_count
from tickstream.llm.ordering import tiebreaker_column, with_offset
from tickstream.operators.joins import lookup_join
from tickstream.sources.workspace import materialize, work_scope


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is used, without shuffling any text.

    ``schedules`` has one row per ``source`` with ``weights``, an array of non-negative numbers.
    The budget is ``budget_share`` times the total ``size`` (word count by default). Each source
    is capped at ``max_epochs`` epochs, and any shortfall is redistributed by weight.

    Each row has ``doc_id``, ``source``, ``size``, its source's ``source_size`` and ``target``,
    ``positions`` (when it is used, from 0 to 1) and ``taken`` (size times number of uses).
    Documents are never split, so a source misses its target by at most half a document, and
    usually by half a short one. A null source is treated as a regular source. Documents of size 0
    and sources without a schedule are not used. Duplicate rows and rows with a null id are
    planned individually.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else F.coalesce(size, F.lit(0)).cast("long")
    )
    with work_scope() as keep:
        sized = docs.select(
            "doc_id", _source_key(), size.alias("size"), _row_key().alias("key")
        )
        sized = materialize(sized.select("*", tiebreaker_column()))
        sources = _source_targets(sized, schedules, budget_share, max_epochs)
        random_order = [
            F.col("source_key"),
            F.xxhash64("key", F.lit(seed)),
            F.col("key"),
        ]
        queue_order = [*random_order, F.col("serial")]
        queued = materialize(with_offset(sized, queue_order, "offset", F.col("size")))
        scheduled = lookup_join(queued, sources, ["source_key"]).withColumn(
            "demands", _cumulative_demands()
        )
        planned = _rebalance_last_epoch(scheduled).withColumn(
            "positions", F.transform("demands", _time_of_demand)
        )
        used_size = (F.col("size") * F.size("positions")).alias("taken")
        base_cols = ["doc_id", "source_key.source", "size", "source_size", "target"]
        return keep(planned.select(*base_cols, used_size, "positions", "key"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per planned use with ``epoch`` and ``position``, range-sorted for training."""
    uses = plan.select("key", F.posexplode("positions").alias("epoch", "position"))
    # The plan already has an entry per duplicate row, so deduplicate the documents on the join key.
    deduplicated = nest_row(docs, key=_row_key()).dropDuplicates(["key"])
    ordered = lookup_join(uses, deduplicated, ["key"]).orderBy("position", "key")
    return unnest_row(ordered, epoch=F.col("epoch"), position=F.col("position"))


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct("source").alias("source_key")


def _row_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))


def _source_targets(
    sized: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, schedule, target and the global start offset of its queue."""
    clamped = F.transform(
        "weights", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    n_points = F.size("weights")
    weights = F.when(n_points == 1, F.concat(clamped, clamped)).when(
        n_points > 1, clamped
    )
    sources = materialize(
        sized.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            schedules.select(_source_key(), weights.alias("weights")),
            "source_key",
            "left",
        )
        .withColumn("integrals", _cumulative_integrals(F.col("weights")))
        .withColumn("weight", F.coalesce(F.element_at("integrals", -1), F.lit(0.0)))
        .withColumn("supply", F.col("source_size") * max_epochs)
    )
    target = F.least(
        F.col("weight") * _solve_water_filling(sources, budget_share), F.col("supply")
    )
    with_starts = with_offset(
        sources, [F.col("source_key")], "queue_start", F.col("source_size")
    )
    return materialize(with_starts.withColumn("target", target))


def _solve_water_filling(sources: DataFrame, budget_share: float) -> float:
    """Find the target per unit weight that fills the budget, capping each source at its supply."""
    level = 0.0
    while True:
        exhausted = F.col("weight") * level >= F.col("supply")
        total, supplied, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(exhausted, F.col("supply")).otherwise(0)),
            # Sum as decimals so the result does not depend on aggregation order.
            F.sum(F.when(~exhausted, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        next_level = (
            (total * budget_share - supplied) / float(active_weight)
            if active_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _cumulative_integrals(weights: Column) -> Column:
    """Integrate a schedule up to each of its points using the trapezoidal rule."""
    n_segments = F.size(weights) - 1

    def append_area(areas: Column, index: Column) -> Column:
        trapezoid = (weights[index - 1] + weights[index]) / 2 / n_segments
        return F.array_append(areas, F.element_at(areas, -1) + trapezoid)

    return F.aggregate(
        F.sequence(F.lit(1), n_segments), F.array(F.lit(0.0)), append_area
    )


def _cumulative_demands() -> Column:
    """Return the source's cumulative demands at which the document is used, one per epoch."""
    midpoint = F.col("offset") - F.col("queue_start") + F.col("size") / 2
    n_uses = F.ceil((F.col("target") - midpoint) / F.col("source_size")).cast("int")
    epochs = F.sequence(F.lit(0), n_uses - 1)
    demands = F.transform(epochs, lambda epoch: midpoint + epoch * F.col("source_size"))
    return F.when(
        (F.col("size") > 0) & (midpoint < F.col("target")), demands
    ).otherwise(F.array())


def _rebalance_last_epoch(scheduled: DataFrame) -> DataFrame:
    """Add or drop each source's shortest documents in its last epoch to approach its target."""
    size, n_uses = F.col("size"), F.size("demands")
    totals = materialize(
        scheduled.groupBy("source_key").agg(F.sum(size * n_uses).alias("supplied"))
    )
    joined = lookup_join(scheduled, totals, ["source_key"])
    deficit = F.col("target") - F.col("supplied")
    in_last_epoch = n_uses * F.col("source_size") >= F.col("target")
    is_candidate = (
        (size > 0) & (size / 2 < F.abs(deficit)) & (in_last_epoch == (deficit < 0))
    )

    shortest_first = [F.col("source_key"), size, F.col("offset")]
    candidates = materialize(
        with_offset(joined.filter(is_candidate), shortest_first, "ahead", size)
    )
    starts = materialize(
        candidates.groupBy("source_key").agg(F.min("ahead").alias("line_start"))
    )
    midpoint = F.col("ahead") - F.col("line_start") + size / 2
    demands = (
        F.when(
            midpoint < deficit, F.array_append("demands", F.col("supplied") + midpoint)
        )
        .when(midpoint < -deficit, F.slice("demands", 1, n_uses - 1))
        .otherwise(F.col("demands"))
    )
    adjusted = lookup_join(candidates, starts, ["source_key"]).withColumn(
        "demands", demands
    )
    return joined.filter(~is_candidate).unionByName(adjusted.select(*joined.columns))


def _time_of_demand(demand: Column) -> Column:
    return let(demand / F.col("target") * F.col("weight"), _time_of_area)


def _time_of_area(area: Column) -> Column:
    """Invert the schedule's integral, which is piecewise quadratic."""
    weights = F.col("weights")
    integrals = F.col("integrals")
    n_segments = F.size(weights) - 1

    def solve(segment: Column) -> Column:
        start_weight = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        residual = (area - integrals[segment]) * n_segments
        weight_at_time = F.sqrt(
            F.greatest(start_weight * start_weight + 2 * slope * residual, F.lit(0.0))
        )
        return (segment + 2 * residual / (start_weight + weight_at_time)) / n_segments

    return let(F.size(F.filter(integrals, lambda integral: integral < area)) - 1, solve)
