"""The diagnostic report: all eleven analyses in one job."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from payrel.functions.measures import MONEY_TYPE
from payrel.operators import analysis
from payrel.operators.tallies import materialize_aggregates
from payrel.plans.load import LoadResult, load_deliveries
from payrel.profile import DEFAULT, Pocket
from payrel.sources.store import Version, publish_reports
from payrel.sources.warehouse import read_warehouse, register_star
from payrel.star import Star

_MAX_KEYS = 3
# Grouping keys of three small aggregates that together cover every analysis.
_GRAINS = (
    ("bank_id", "mode_id", "device_id", "hour"),
    ("hour", "weekday", "month"),
    ("status", "reason_id"),
)


@dataclass(frozen=True)
class Section:
    """An analysis and the names of its key, count, percentage and amount columns."""

    run: Callable[..., DataFrame]
    keys: Sequence[str]
    count: str | None = "total_txns"
    pct: str = analysis.RATE_COLUMN
    amount: str | None = None
    takes_pocket: bool = False


SECTIONS = {
    section.run.__name__: section
    for section in (
        Section(
            analysis.status_summary, ["status"], "txns", "pct_of_total", "total_amount"
        ),
        Section(analysis.failure_by_bank, ["bank_name"], amount="revenue_lost"),
        Section(analysis.failure_by_mode, ["mode_name"]),
        Section(analysis.failure_by_device, ["device_type", "os_version"]),
        Section(analysis.failure_by_hour, ["hour_of_day"]),
        Section(
            analysis.failure_by_hour_weekday, ["hour_of_day", "weekday"], count=None
        ),
        Section(analysis.worst_bank_mode, ["bank_name", "mode_name"]),
        Section(analysis.worst_bank_device, ["bank_name", "device_type", "os_version"]),
        Section(
            analysis.segment_vs_rest,
            ["segment"],
            amount="revenue_lost",
            takes_pocket=True,
        ),
        Section(analysis.monthly_change, ["month"]),
        Section(
            analysis.reason_share, ["reason_text"], "occurrences", "pct_of_failures"
        ),
    )
}


def preaggregate_star(star: Star) -> Star:
    """Pre-aggregate the payments in a single scan, so the analyses do not rescan them."""
    return star.with_summaries(materialize_aggregates(star.txns, _GRAINS))


def run_analyses(
    star: Star,
    names: Collection[str] = tuple(SECTIONS),
    pocket: Pocket = DEFAULT.pocket,
) -> dict[str, DataFrame]:
    """Run the named analyses (all by default). Multiple analyses share one scan of the payments.

    The tables stay registered for follow-up SQL queries in the same session.
    """
    sections = {name: SECTIONS[name] for name in names}
    star = register_star(star)
    if len(sections) > 1:
        star = preaggregate_star(star)
    return {
        name: section.run(star, pocket) if section.takes_pocket else section.run(star)
        for name, section in sections.items()
    }


def publish_analyses(
    star: Star,
    target: str,
    names: Collection[str] = tuple(SECTIONS),
    pocket: Pocket = DEFAULT.pocket,
) -> Version:
    """Publish each analysis as a table of the same name, preserving its columns and row order."""
    return publish_reports(
        star.txns.sparkSession, target, run_analyses(star, names, pocket)
    )


def load_and_analyse(
    spark: SparkSession,
    sources: Sequence[str],
    warehouse: str,
    target: str,
    pocket: Pocket = DEFAULT.pocket,
) -> tuple[list[LoadResult], Version | None]:
    """Load the latest valid delivery, then publish the analyses of the loaded tables.

    ``sources`` is ordered from oldest to newest. Returns the load attempts and the published
    report, which is ``None`` if every delivery was rejected.
    """
    attempts = []
    for source in reversed(sources):
        attempts += load_deliveries(spark, [source], warehouse)
        if attempts[-1].accepted:
            star = read_warehouse(attempts[-1].live)
            return attempts, publish_analyses(star, target, pocket=pocket)
    return attempts, None


def stack_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the main metrics of several analyses into one table, casting their keys to strings."""

    def normalize_result(name: str) -> DataFrame:
        section = SECTIONS[name]
        keys = [*section.keys, *["NULL"] * (_MAX_KEYS - len(section.keys))]
        return results[name].selectExpr(
            f"'{name}' AS analysis",
            *(
                f"CAST({key} AS STRING) AS key{index}"
                for index, key in enumerate(keys, start=1)
            ),
            f"CAST({section.count or 'NULL'} AS BIGINT) AS row_count",
            f"{section.pct} AS pct",
            f"CAST({section.amount or 'NULL'} AS {MONEY_TYPE}) AS amount",
        )

    return reduce(DataFrame.union, map(normalize_result, results))
