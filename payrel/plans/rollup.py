"""Monthly totals per bank and mode, refreshed incrementally from daily gateway messages."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, xxhash64, zeroifnull

from payrel.functions.clock import bucket
from payrel.operators.feed import is_accepted, get_latest_revisions, validate_messages
from payrel.operators.joins import build_id_range_filter, semi_join_ids
from payrel.operators.tallies import failure_rate, aggregate_payments
from payrel.plans.ledger import TOTALS_TABLE, apply_revisions, build_ledger_entry
from payrel.schema import TABLES
from payrel.sources.store import Version, open_store
from payrel.star import Star
from payrel.workspace import collect_small, scratch_scope, stage_to_parquet

ROLLUP_KEYS = ("month", "bank_id", "mode_id")


def refresh_rollup(star: Star, feed: DataFrame, target: str) -> Version:
    """Refresh the stored totals, publishing a version after each day of the feed.

    Totals are initialized from the payments in ``star`` and rebuilt if any of its tables changes.
    A day is reprocessed only if its message checksum has changed, so an interrupted run resumes
    where it stopped, and a run with no new data reads no payments.
    """
    spark = feed.sparkSession
    version, fingerprint = open_store(spark, target), _fingerprint_star(star)
    if version.notes.get("base") != fingerprint:
        draft = version.blank_draft()
        draft.replace(
            TOTALS_TABLE,
            aggregate_payments(star.txns, *ROLLUP_KEYS).drop("total_amount"),
        )
        version = draft.publish(base=fingerprint, days={})

    sent_date = to_date("sent_at")
    daily_checksums = collect_small(
        feed.groupBy(sent_date).agg(_checksum("message_id")), "days of messages"
    )
    changed_days = {
        day: checksum
        for day, checksum in daily_checksums
        if version.notes["days"].get(str(day)) != checksum
    }
    if not changed_days:
        return version
    with scratch_scope(spark):
        messages = feed.where(sent_date.isin(list(changed_days)))
        id_filter = build_id_range_filter(messages)
        revisions = stage_to_parquet(
            _daily_revisions(star, messages, id_filter), partition_by="day"
        )
        for day in sorted(changed_days):
            draft = version.draft()
            apply_revisions(
                draft, revisions.where(col("day") == day), ROLLUP_KEYS, id_filter
            )
            version = draft.publish(
                days=version.notes["days"] | {str(day): changed_days[day]}
            )
    return version


def read_rollup(version: Version) -> DataFrame:
    """Read the stored totals with their failure rate."""
    return version.read(TOTALS_TABLE).select(
        *ROLLUP_KEYS, "total", "failed", failure_rate(), "revenue_lost"
    )


def _fingerprint_star(star: Star) -> str:
    """Hash each input file's path, size and modification time, or the rows of in-memory tables."""
    files = {table: star[table].inputFiles() for table in TABLES}
    checksums = [
        star[table].agg(_checksum(*table.columns))
        for table in TABLES
        if not files[table]
    ]
    if paths := [unquote(path) for paths in files.values() for path in paths]:
        listing = star.txns.sparkSession.read.format("binaryFile").load(paths)
        checksums.append(listing.agg(_checksum("path", "length", "modificationTime")))
    return " ".join(df.first()[0] for df in checksums)


def _checksum(*columns: str) -> Column:
    return zeroifnull(F.sum(xxhash64(*columns).cast("decimal(28,0)"))).cast("string")


def _daily_revisions(star: Star, feed: DataFrame, id_filter: Column) -> DataFrame:
    """Return the latest valid message per payment and day, scanning the payments only once."""
    messages = (
        validate_messages(feed, star)
        .where(is_accepted())
        .withColumns({"day": to_date("sent_at"), "entry": _build_rollup_entry()})
    )
    existing = semi_join_ids(star.txns.where(id_filter), feed)
    opening_entries = existing.select("txn_id", _build_rollup_entry().alias("opening"))
    return get_latest_revisions(messages, ["entry"], ["txn_id", "day"]).join(
        opening_entries, "txn_id", "left"
    )


def _build_rollup_entry() -> Column:
    return build_ledger_entry(bucket("month"), "bank_id", "mode_id")
