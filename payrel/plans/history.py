"""SCD Type 2 payment history, for reproducing metrics as of a point in time.

Alongside ``history``, the store keeps every valid message in ``revisions``: a message that is a
no-op today can become a version if a late-arriving message precedes it.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from payrel.operators.feed import VALUE_COLUMNS, is_accepted, validate_messages
from payrel.operators.joins import build_id_range_filter, semi_join_ids, anti_join_ids
from payrel.operators.ordering import ordered_groups
from payrel.schema import FEED, TIME, TXNS
from payrel.sources.store import Version, open_store, relative_file_path
from payrel.star import Star
from payrel.workspace import collect_small, scratch_scope, stage_to_parquet

HISTORY_TABLE = "history"
REVISIONS_TABLE = "revisions"


def get_or_create_history(txns: DataFrame, target: str) -> Version:
    """Return the history at ``target``, initializing it with ``txns`` as version 1 if missing."""
    version = open_store(txns.sparkSession, target)
    if HISTORY_TABLE in version:
        return version
    draft = version.draft()
    unbounded = lit(None).cast(TIME)
    initial_versions = txns.select("txn_id", lit(1).alias("version"), *VALUE_COLUMNS)
    draft.replace(
        HISTORY_TABLE,
        initial_versions.withColumns({"valid_from": unbounded, "valid_to": unbounded}),
    )
    return draft.publish()


def update_history(version: Version, feed: DataFrame, dimensions: Star) -> Version:
    """Merge valid messages into the history, rewriting only files with affected payments."""
    draft = version.draft()
    with scratch_scope(version.spark):
        in_id_range = build_id_range_filter(feed)
        valid_messages = (
            validate_messages(feed, dimensions)
            .where(is_accepted())
            .select(FEED.columns)
            .distinct()
        )
        existing_revisions = version.read_or_empty(
            REVISIONS_TABLE, valid_messages
        ).where(in_id_range)
        new_messages = valid_messages.join(
            existing_revisions, "message_id", "left_anti"
        ).sortWithinPartitions("txn_id")
        new_revisions = draft.append(
            REVISIONS_TABLE,
            new_messages.select("txn_id", "sent_at", "message_id", *VALUE_COLUMNS),
        )
        if new_revisions.isEmpty():
            return version

        history = version.read(HISTORY_TABLE).withColumn("file", relative_file_path())
        stale_rows = stage_to_parquet(
            semi_join_ids(history.where(in_id_range), new_revisions)
        )
        files = [
            file
            for (file,) in collect_small(stale_rows.select("file").distinct(), "files")
        ]
        revisions = semi_join_ids(
            draft.read(REVISIONS_TABLE).where(in_id_range), new_revisions
        )
        rebuilt_rows = _build_versions(
            stale_rows.where("valid_from IS NULL"), revisions
        )
        unchanged_rows = anti_join_ids(
            draft.take_out(HISTORY_TABLE, files), new_revisions
        )
        draft.append(
            HISTORY_TABLE,
            unchanged_rows.unionByName(rebuilt_rows).sortWithinPartitions("txn_id"),
        )
    return draft.publish()


def payments_as_of(version: Version, as_of: dt.datetime) -> DataFrame:
    """Return a snapshot of the payments with all messages sent up to ``as_of`` applied."""
    as_of_time = lit(as_of.isoformat()).cast(TIME)
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_time)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of_time)
    return (
        version.read(HISTORY_TABLE)
        .where(has_started & not_expired)
        .select(TXNS.columns)
    )


def _build_versions(initial_versions: DataFrame, revisions: DataFrame) -> DataFrame:
    state = struct(*VALUE_COLUMNS).alias("state")
    grouped_revisions = revisions.groupBy("txn_id", col("sent_at").alias("valid_from"))
    states = grouped_revisions.agg(max_by(state, "message_id").alias("state"))
    states = states.union(initial_versions.select("txn_id", "valid_from", state))
    # Wrapping the sort key in a struct keeps it non-null; a null timestamp inside sorts first.
    states = stage_to_parquet(states.withColumn("turn", struct("valid_from")))
    has_changed = ~col("state").eqNullSafe(col("previous"))
    return (
        ordered_groups(states, ["txn_id"], ["turn"])
        .with_previous("previous", col("state"))
        .with_sums_before(earlier=has_changed.cast("int"))
        .with_next("valid_to", when(has_changed, col("valid_from")))
        .rows.where(has_changed)
        .selectExpr(
            "txn_id", "int(earlier + 1) AS version", "state.*", "valid_from", "valid_to"
        )
    )
