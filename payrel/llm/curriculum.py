"""Mix data sources using weights that vary during training. Uses only DataFrame functions.

A *schedule* lists a source's weights at evenly spaced points from the start of training (0) to
the end (1), with linear interpolation in between. Its integral determines the source's total word
count, and its cumulative integral determines the words consumed up to any point. A document's
*position* is the point at which that cumulative word count reaches the document's midpoint.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from payrel.llm.texts import bind, document_key, text_or_empty, words
from payrel.operators.joins import SaltedJoin, shortlist
from payrel.operators.ordering import with_row_index, ordered_groups
from payrel.workspace import stage_to_parquet

MAX_EPOCHS = 3
# Mean weights are 1, 2 and 3. The first schedule ramps down as the third ramps up.
DEFAULT_SCHEDULE_CYCLE = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))


def assign_round_robin_schedules(
    docs: DataFrame, cycle: Sequence[Sequence[float]] = DEFAULT_SCHEDULE_CYCLE
) -> DataFrame:
    """Return ``source, schedule``, assigned round-robin in source code point order, nulls last."""
    sources = shortlist(docs.select("source", _origin()).distinct())
    schedules = array(
        *(lit([float(weight) for weight in schedule]) for schedule in cycle)
    )
    index = (col("turn") % len(cycle)).cast("int")
    return with_row_index(sources, ["origin"], "turn").select(
        "source", schedules[index].alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, positions`` per row of ``docs``.

    The word budget, ``budget_share`` of the corpus, is allocated in proportion to the integrals of
    ``schedules`` (``source, schedule``, one row per source). Each target is capped at ``max_epochs``
    times the source size, and the excess is redistributed by weight. Each source samples whole
    documents in the same random order every epoch, ending within half a short document of its
    target. ``positions`` has one entry for each time the document is sampled.

    Null is a valid source. Null or blank texts and sources without a schedule are never sampled.
    Null or negative weights are treated as 0. Rows with the same id, source and text are sampled
    together as one document. Empty input returns no rows, and other columns are ignored.
    """
    plan = _build_plan(docs, schedules, budget_share, max_epochs, seed)
    sampled_words = (col("size") * size("positions")).alias("taken")
    return plan.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "positions",
    )


def build_training_order(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the ``plan_curriculum`` mix as globally sorted ``position, epoch, row`` records.

    ``row`` is a struct of all ``docs`` columns, regardless of name. Ties are broken by ``doc_id``.
    """
    join_keys = ["origin", "document"]
    plan = _build_plan(docs, schedules, budget_share, max_epochs, seed)
    doc_positions = shortlist(plan.select(*join_keys, "positions"))
    keyed_docs = docs.select(
        _origin(), document_key().alias("document"), struct("*").alias("row")
    )
    return (
        SaltedJoin(keyed_docs, join_keys)
        .attach(doc_positions)
        .select(posexplode("positions").alias("epoch", "position"), "row")
        .select("position", "epoch", "row")
        .orderBy("position", "row.doc_id")
    )


def _origin() -> Column:
    """Encode the source as a non-null key that sorts null sources last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("origin")


def _build_plan(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Build one plan row per distinct document. Texts are scanned once and never shuffled."""
    word_count = size(words(text_or_empty())).cast("long").alias("size")
    unique_docs = stage_to_parquet(
        docs.select(_origin(), "source", document_key().alias("document"), word_count)
        .groupBy("origin", "source", "document", "size")
        .agg(count("*").alias("copies"))
        .withColumns(
            {"lot": xxhash64(lit(seed), "document"), "load": expr("size * copies")}
        )
    )
    targets = _compute_source_targets(unique_docs, schedules, budget_share, max_epochs)

    def compute_midpoint(epoch: Column) -> Column:
        is_full_epoch = (epoch + 1) * col("source_size") <= col("target")
        offset = when(is_full_epoch, col("ahead")).otherwise(col("ahead_at_last"))
        return epoch * col("source_size") + offset + col("load") / 2

    midpoints = transform(
        lit(list(range(max(math.ceil(max_epochs), 1)))), compute_midpoint
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled, lambda midpoint: _inverse_cdf(midpoint / col("target"))
    )
    return _with_epoch_offsets(unique_docs, targets).withColumn("positions", positions)


def _with_epoch_offsets(unique_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add source targets and each document's word offset in a full epoch and in the final one.

    The final epoch is truncated at the target. From the first document that does not fit, the rest
    are ordered shortest first, so a long document at the cutoff cannot cause a large deviation.
    """
    word_count = col("load")
    with_offsets = (
        ordered_groups(unique_docs, ["origin"], ["lot"])
        .with_sums_before(ahead=word_count)
        .rows
    )
    fits_last_epoch = col("ahead") + word_count <= try_mod("target", "source_size")
    tiered = SaltedJoin(unique_docs, ["origin"]).attach(targets, onto=with_offsets)
    tiered = stage_to_parquet(
        tiered.withColumn("tier", when(fits_last_epoch, 0).otherwise(word_count))
    )
    last_epoch_order = ordered_groups(tiered, ["origin"], ["tier", "lot"])
    return last_epoch_order.with_sums_before(ahead_at_last=word_count).rows


def _compute_source_targets(
    unique_docs: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's word target by water-filling: min(cap, weight * shared scale)."""
    sources = shortlist(
        unique_docs.groupBy("origin")
        .agg(F.sum("load").alias("source_size"))
        .join(_integrate_schedules(schedules), "origin", "left")
        .withColumn("weight", zeroifnull("weight"))
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    # Sources reach their caps in order of cap / weight. Assuming too few or too many are capped
    # underestimates the scale, so the correct value is the maximum over all candidates.
    active_sources = sources.where("weight > 0").withColumn(
        "full_at", expr("cap / weight")
    )
    prefix_sums = ordered_groups(
        active_sources, [], ["full_at", "origin"]
    ).with_sums_before(full_words=col("cap"), full_weight=col("weight"))
    remaining_words = budget_share * (total_words or 0) - col("full_words")
    remaining_weight = (total_weight or 0) - col("full_weight")
    scale = (
        prefix_sums.rows.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = least("cap", col("weight") * scale).alias("target")
    return sources.select("origin", "source_size", "knots", "areas", target)


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each schedule's ``knots``, cumulative trapezoidal ``areas`` and mean ``weight``."""
    weights = transform(
        "schedule", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    knots = col("knots")

    def integrate_to_knot(knot: Column, index: Column) -> Column:
        total = aggregate(
            F.slice(knots, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return total - (knots[0] + knot) / 2

    padded_weights = when(size(weights) == 1, concat(weights, weights)).otherwise(
        weights
    )
    return (
        schedules.select(_origin(), padded_weights.alias("knots"))
        .withColumn("areas", transform(knots, integrate_to_knot))
        .withColumn("weight", expr("try_element_at(areas, -1) / (size(knots) - 1)"))
    )


def _inverse_cdf(fraction: Column) -> Column:
    """Return the training position at which a source reaches ``fraction`` of its target."""
    knots, areas = col("knots"), col("areas")
    area = fraction * element_at(areas, -1)
    num_segments = size(knots) - 1

    def invert_segment(index: Column) -> Column:
        residual = area - areas[index]
        weight = knots[index]
        slope = knots[index + 1] - knots[index]
        # Solve weight * t + slope * t**2 / 2 = residual, in a form that is valid for zero slope.
        weight_at_t = sqrt(greatest(weight * weight + 2 * slope * residual, lit(0.0)))
        return (
            index + zeroifnull(try_divide(2 * residual, weight + weight_at_t))
        ) / num_segments

    return bind(
        least(size(F.filter(areas, lambda bound: bound <= area)), num_segments) - 1,
        invert_segment,
    )
