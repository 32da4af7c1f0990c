"""Synthetic payments. Each step adds one random column to any DataFrame with its input columns."""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    least,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from payrel.functions.clock import TIME_BUCKETS, HOURS, seconds_interval
from payrel.functions.draws import DEFAULT_SEED, SeededRandom
from payrel.functions.measures import is_failed
from payrel.operators.risk import failure_risk
from payrel.operators.tallies import with_time_buckets, with_labels
from payrel.profile import DEFAULT, Profile, ReasonBoost, Traffic, matches
from payrel.schema import (
    AMOUNT,
    FAILED,
    MERCHANTS,
    ROUTE_LOOKUPS,
    SUCCESS,
    TIME,
    TXNS,
    USERS,
)
from payrel.star import Star
from payrel.synthesis.choices import generate_ids, with_random_choice
from payrel.workspace import collect_small

DEFAULT_ROWS = 100_000
# Log-normal samples at or above this value map to the upper bound of the mode's amount range.
_TAIL_CUTOFF = 6.0


def with_txn_time(
    df: DataFrame,
    rng: SeededRandom,
    traffic: Traffic = DEFAULT.traffic,
    name: str = "txn_time",
) -> DataFrame:
    """Add a random transaction timestamp.

    The day follows a triangular distribution, the hour is weighted by traffic, and the minute and
    second are uniform.
    """
    day = floor(rng.triangular("day", traffic.peak) * traffic.days)
    hour_groups = groupby(HOURS, key=traffic.hour_weights.__getitem__)
    hour = rng.weighted(
        "hour", [(list(hours), weight) for weight, hours in hour_groups]
    )
    offset_seconds = (day * 24 + hour) * 3600 + rng.below("second of hour", 3600)
    return df.withColumn(
        name, lit(traffic.first_day).cast(TIME) + seconds_interval(1) * offset_seconds
    )


def with_amount(
    df: DataFrame,
    rng: SeededRandom,
    ranges: Mapping[str, Sequence[float]] = DEFAULT.amount_ranges,
    name: str = "amount",
) -> DataFrame:
    """Add a long-tailed amount within the range for ``mode_name``, or null if it has no range."""
    fraction = least(exp(rng.normal("amount")) / _TAIL_CUTOFF, lit(1.0))
    range_by_mode = map_from_arrays(
        lit(list(ranges)), lit(list(map(list, ranges.values())))
    )
    low, high = (try_element_at(range_by_mode, col("mode_name"))[i] for i in (0, 1))
    return df.withColumn(name, (low + (high - low) * fraction).cast(AMOUNT))


def with_failure_reason(
    df: DataFrame,
    reasons: DataFrame,
    rng: SeededRandom,
    boosts: Sequence[ReasonBoost] = DEFAULT.reason_boosts,
    name: str = "reason_id",
) -> DataFrame:
    """Add a reason id sampled by weight: 1 for every id, plus any boosts that match the row."""
    text_by_id = dict(
        sorted(collect_small(reasons.select("reason_id", "reason_text"), "reasons"))
    )
    weighted_ids = [(list(text_by_id), 1.0)]
    for boost in boosts:
        match_indicator = matches(boost.where).cast("double")
        for text, extra_weight in boost.add.items():
            weighted_ids.append(
                (
                    [
                        reason_id
                        for reason_id in text_by_id
                        if text_by_id[reason_id] == text
                    ],
                    match_indicator * extra_weight,
                )
            )
    return df.withColumn(name, rng.weighted("reason", weighted_ids))


def generate_transactions(
    dimensions: Star,
    num_rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
    profile: Profile = DEFAULT,
) -> DataFrame:
    """Generate payments with ids starting at 1 and failure rates set by the profile's risk rules.

    Users, merchants, banks and devices are sampled uniformly from the dimensions. Modes are sampled
    uniformly from those that have an amount range.
    """
    rng = SeededRandom(TXNS.key, seed)
    eligible_modes = dimensions.modes.where(
        col("mode_name").isin(list(profile.amount_ranges))
    )
    dimensions = dimensions.replacing(payment_modes=eligible_modes)

    payments = generate_ids(eligible_modes.sparkSession, TXNS.key, num_rows)
    for table in (USERS, MERCHANTS, *ROUTE_LOOKUPS):
        payments = with_random_choice(
            payments, dimensions[table].select(table.key), rng
        )
    payments = with_txn_time(
        with_labels(payments, dimensions, ROUTE_LOOKUPS), rng, profile.traffic
    )
    payments = with_amount(
        with_time_buckets(payments, TIME_BUCKETS), rng, profile.amount_ranges
    )
    payments = with_failure_reason(
        payments, dimensions.reasons, rng, profile.reason_boosts
    )
    should_fail = rng.uniform("outcome") < failure_risk(profile.risk)
    return (
        payments.withColumn("status", when(should_fail, FAILED).otherwise(SUCCESS))
        .withColumn("reason_id", when(is_failed(), col("reason_id")))
        .select(*TXNS.columns)
    )
