"""Upsert gateway messages into the warehouse's payments table, without a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from payrel.operators.feed import (
    REVISION_COLUMNS,
    is_accepted,
    get_latest_revisions,
    is_newer_revision,
    validate_messages,
)
from payrel.operators.joins import build_id_range_filter, semi_join_ids, anti_join_ids
from payrel.schema import TXNS
from payrel.sources.catalog import update_catalogs
from payrel.sources.store import Version, relative_file_path
from payrel.sources.warehouse import MONTH, cluster_payments
from payrel.star import Star
from payrel.workspace import collect_small, scratch_scope, stage_to_parquet

FEED_QUARANTINE_TABLE = "feed_quarantine"

# Each merged payment records the message that last updated it, so replaying that message, or an
# older one, is a no-op. These columns are null in files that no merge has rewritten.
_STORED_SCHEMA = (
    f"{TXNS.ddl}, origin string, sent_at timestamp_ntz, message_id bigint, {MONTH} date"
)
_COLUMNS = (*TXNS.columns, "origin", *REVISION_COLUMNS)


def merge_feed(warehouse: Version, feed: DataFrame, dimensions: Star) -> Version:
    """Apply each payment's latest valid message, and quarantine the invalid ones.

    Only the files that contain an updated payment are rewritten. The payments and quarantine
    tables are published atomically, so readers never see a partial merge.
    """
    draft = warehouse.draft()
    with scratch_scope(warehouse.spark):
        validated = stage_to_parquet(validate_messages(feed, dimensions))
        existing = warehouse.read(TXNS.name, _STORED_SCHEMA).withColumn(
            "file", relative_file_path()
        )
        revisions = get_latest_revisions(validated.where(is_accepted()))
        upserts = stage_to_parquet(
            _find_upserts(
                revisions,
                semi_join_ids(existing.where(build_id_range_filter(validated)), feed),
            )
        )

        if affected_files := collect_small(
            upserts.select("old_file").distinct(), "files"
        ):
            file_rows = draft.take_out(
                TXNS.name, [file for (file,) in affected_files if file], _STORED_SCHEMA
            )
            unchanged = anti_join_ids(file_rows, upserts)
            rewritten = unchanged.select(*_COLUMNS).union(upserts.select(*_COLUMNS))
            draft.append(TXNS.name, cluster_payments(rewritten), MONTH)

        rejected = validated.where(~is_accepted()).distinct()
        if FEED_QUARANTINE_TABLE in draft:
            rejected = rejected.join(
                draft.read(FEED_QUARANTINE_TABLE), "message_id", "left_anti"
            )
        draft.append(FEED_QUARANTINE_TABLE, rejected)
    return update_catalogs(draft.publish())


def read_merged_payments(warehouse: Version) -> DataFrame:
    """Read the payments with their ``origin``: 'kept' (as loaded), 'updated' or 'inserted'."""
    payments = warehouse.read(TXNS.name, _STORED_SCHEMA)
    return payments.selectExpr(*TXNS.columns, "coalesce(origin, 'kept') AS origin")


def _find_upserts(revisions: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the revisions to upsert, with their ``origin`` and the file of any replaced row."""
    before = existing.select(
        "txn_id", struct("file", "origin", *REVISION_COLUMNS).alias("before")
    )
    return (
        revisions.join(before, "txn_id", "left")
        .where(is_newer_revision("before"))
        .selectExpr(
            *revisions.columns,
            "IF(before IS NULL, 'inserted', coalesce(before.origin, 'updated')) AS origin",
            "before.file AS old_file",
        )
    )
