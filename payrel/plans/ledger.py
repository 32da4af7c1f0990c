"""Incrementally maintain totals as payments are corrected, without a full recompute.

The ``ledger`` table is append-only, with one row per applied payment revision. A newer revision
subtracts the payment's previous entry from ``totals`` and adds its own. Any other revision is
ignored, so duplicate and out-of-order messages are safe. Ledger files are sorted by id, and reads
are pruned to the id ranges of the incoming revisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from payrel.functions.measures import is_failed
from payrel.operators.feed import REVISION_COLUMNS, is_newer_revision
from payrel.operators.joins import build_id_range_filter, semi_join_ids
from payrel.operators.tallies import aggregate_payments
from payrel.sources.store import Draft

LEDGER_TABLE = "ledger"
TOTALS_TABLE = "totals"


def build_ledger_entry(*keys: Column | str) -> Column:
    """Build a struct of a payment's grouping keys and its contribution to the totals."""
    lost_amount = when(is_failed(), col("amount"))
    return struct(
        *keys, is_failed().cast("bigint").alias("failed"), lost_amount.alias("lost")
    )


def apply_revisions(
    draft: Draft,
    revisions: DataFrame,
    keys: Sequence[str],
    id_filter: Column | None = None,
) -> DataFrame:
    """Apply one revision per payment and return the updated totals grouped by ``keys``.

    ``revisions`` has ``txn_id``, the revision columns, an ``entry`` and an ``opening`` entry:
    the payment's contribution to the totals before its first revision, or null. To reuse a
    ``build_id_range_filter`` result that covers the revisions, pass it as ``id_filter``.
    """
    previous_entry = col("opening")
    if LEDGER_TABLE in draft:
        id_filter = build_id_range_filter(revisions) if id_filter is None else id_filter
        latest_entries = (
            semi_join_ids(draft.read(LEDGER_TABLE).where(id_filter), revisions)
            .groupBy("txn_id")
            .agg(F.max(struct(*REVISION_COLUMNS, "entry")).alias("booked"))
        )
        revisions = revisions.join(latest_entries, "txn_id", "left").where(
            is_newer_revision("booked")
        )
        previous_entry = coalesce("booked.entry", previous_entry)
    ledger_rows = revisions.select(
        "txn_id", *REVISION_COLUMNS, "entry", previous_entry.alias("replaced")
    )
    appended = draft.append(LEDGER_TABLE, ledger_rows.sortWithinPartitions("txn_id"))
    deltas = compute_deltas(appended)
    totals = aggregate_payments(
        draft.read_or_empty(TOTALS_TABLE, deltas).unionByName(deltas), *keys
    )
    return draft.replace(TOTALS_TABLE, totals.where("total > 0"))


def compute_deltas(ledger_rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return signed deltas that add each row's ``entry`` and subtract its ``replaced`` entry."""
    return (
        ledger_rows.selectExpr(
            *passthrough_columns, "stack(2, 1L, entry, -1L, replaced) AS (total, moved)"
        )
        .where("moved IS NOT NULL")
        .select(*passthrough_columns, "total", "moved.*")
        .withColumn("failed", expr("total * failed"))
        .withColumn("revenue_lost", expr("IF(total > 0, lost, -lost)"))
        .drop("lost")
    )
