"""Close each day once, using the data received by end of day. Late data becomes an adjustment.

Receipts are buffered until a receipt from a later day shows that their day is complete. The close
then computes deltas between each payment's latest message and its state in earlier closes, falling
back to the opening payments. The opening totals plus all closes through a given day equal the
totals as of that day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit, struct

from payrel.functions.clock import bucket
from payrel.functions.measures import MONEY_TYPE
from payrel.operators.feed import REVISION_COLUMNS, is_accepted, validate_messages
from payrel.operators.joins import build_id_range_filter, semi_join_ids, shortlist
from payrel.operators.tallies import aggregate_payments
from payrel.plans.ledger import LEDGER_TABLE, build_ledger_entry, compute_deltas
from payrel.schema import ID, TIME
from payrel.sources.store import Draft, Version
from payrel.star import Star
from payrel.streaming.jobs import StreamJob
from payrel.workspace import literal_rows, stage_to_parquet

RECEIPTS = "receipts"
CLOSES = "closes"
CLOSE_DAY = "close_day"

_CLOSE_SCHEMA = (
    f"{CLOSE_DAY} date, payment_day date, bank_id {ID}, txns_delta bigint, failed_delta bigint,"
    f" lost_delta {MONEY_TYPE}"
)


def daily_close(
    arrivals: DataFrame, current_feed: Callable[[], DataFrame], star: Star
) -> StreamJob:
    """Append each arrival day's deltas, by payment day and bank, to the ``closes`` table.

    ``arrivals`` is the stream of receipts in arrival order. Each close looks up the corresponding
    messages in ``current_feed``. ``star`` provides the opening payments and the dimensions used to
    validate messages. The latest day stays open until the job's ``close`` is called. A receipt
    that arrives after its day was closed is assigned to the first open day.
    """

    def get_open_days(draft: Draft) -> list[str]:
        closed_through = draft.notes.get("closed_through", "")
        return sorted(day for day in draft.partitions(RECEIPTS) if day > closed_through)

    def close_days(draft: Draft, days: Sequence[str]) -> None:
        if days:
            updates = _latest_per_day(
                draft.read_partitions(RECEIPTS, days), current_feed(), star
            )
            draft.append(
                CLOSES,
                _compute_deltas(
                    _update_ledger(draft, stage_to_parquet(updates), star.txns)
                ),
                CLOSE_DAY,
            )
            draft.notes["closed_through"] = days[-1]

    def process_receipts(batch_df: DataFrame, draft: Draft) -> None:
        first_open_day = date_add(
            lit(draft.notes.get("closed_through")).cast("date"), 1
        )
        day = greatest(col("arrived_at").cast("date"), first_open_day).alias(CLOSE_DAY)
        draft.append(RECEIPTS, batch_df.select("message_id", day), CLOSE_DAY)
        close_days(draft, get_open_days(draft)[:-1])

    def read_closes(version: Version) -> DataFrame:
        empty_df = literal_rows(version.spark, [], _CLOSE_SCHEMA)
        return version.read_or_empty(CLOSES, empty_df).select(empty_df.columns)

    def close_all_days(draft: Draft) -> None:
        close_days(draft, get_open_days(draft))

    return StreamJob(
        arrivals.dropna(subset="arrived_at"),
        process_receipts,
        read_closes,
        close_all_days,
    )


def _with_state(payments: DataFrame) -> DataFrame:
    """Add a ``state`` struct that holds the payment's ledger entry and sorts by revision."""
    entry = build_ledger_entry(bucket("day"), "bank_id").alias("entry")
    return payments.withColumn("state", struct(*REVISION_COLUMNS, entry))


def _latest_per_day(
    receipts: DataFrame, feed: DataFrame, dimensions: Star
) -> DataFrame:
    """Return the latest valid state per payment and day, dating messages by first arrival."""
    first_arrivals = shortlist(
        receipts.groupBy("message_id").agg(F.min(CLOSE_DAY).alias(CLOSE_DAY))
    )
    messages = stage_to_parquet(
        semi_join_ids(feed, first_arrivals, "message_id")
        .distinct()
        .join(first_arrivals, "message_id")
    )
    valid_messages = _with_state(
        validate_messages(messages, dimensions).where(is_accepted())
    )
    return valid_messages.groupBy("txn_id", CLOSE_DAY).agg(
        F.max("state").alias("state")
    )


def _update_ledger(
    draft: Draft, updates: DataFrame, opening_payments: DataFrame
) -> DataFrame:
    """Append to the ledger each state newer than all earlier ones, and return the appended rows.

    The ``before`` column holds the superseded state. A payment has at most one row per day, so its
    window partition stays small regardless of its message count.
    """
    null_revision_cols = {
        "sent_at": lit(None).cast(TIME),
        "message_id": lit(None).cast(ID),
    }
    known_states = _with_state(opening_payments.withColumns(null_revision_cols)).select(
        "txn_id", "state"
    )
    known_states = known_states.union(
        draft.read_or_empty(LEDGER_TABLE, known_states).select(known_states.columns)
    )
    prior_states = semi_join_ids(
        known_states.where(build_id_range_filter(updates)), updates
    )
    txn_window = Window.partitionBy("txn_id").orderBy(CLOSE_DAY)
    latest_prior_state = F.max("state").over(
        txn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = (
        updates.unionByName(prior_states, allowMissingColumns=True)
        .withColumn("before", latest_prior_state)
        .where(f"{CLOSE_DAY} IS NOT NULL AND (before IS NULL OR state > before)")
    )
    return draft.append(LEDGER_TABLE, changes)


def _compute_deltas(changes: DataFrame) -> DataFrame:
    entries = changes.selectExpr(CLOSE_DAY, "state.entry", "before.entry AS replaced")
    return (
        aggregate_payments(
            compute_deltas(entries, CLOSE_DAY), CLOSE_DAY, "day", "bank_id"
        )
        .where("total <> 0 OR failed <> 0 OR revenue_lost <> 0")
        .toDF(
            CLOSE_DAY,
            "payment_day",
            "bank_id",
            "txns_delta",
            "failed_delta",
            "lost_delta",
        )
    )
