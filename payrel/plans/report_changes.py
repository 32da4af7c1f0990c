"""Compare diagnostic report metrics across reloads, merges or reporting periods."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from payrel.plans.report import SECTIONS, stack_results
from payrel.sources.store import Version

_METRIC_COLUMNS = ("row_count", "pct", "amount")


def diff_reports(old: Version, new: Version) -> DataFrame:
    """Return rows that differ between two published reports, with ``old_`` and ``new_`` metrics.

    Either may come from ``publish_analyses`` or from the analyses' SQL file; no payments are read.
    ``change`` is 'changed', 'added' or 'removed'; the last two also cover rows entering or leaving
    a worst-N ranking. Key matching is null-safe. Only analyses present in both reports are
    compared, and each is sorted by absolute change in percentage, descending.
    """
    common_analyses = [name for name in SECTIONS if name in old and name in new]
    if not common_analyses:
        raise FileNotFoundError(
            f"no analysis is published in both {old.root} and {new.root}"
        )
    joined = _read_keyed_metrics(old, common_analyses, "old").join(
        _read_keyed_metrics(new, common_analyses, "new"), "key", "full"
    )
    changes = joined.where("NOT old <=> new").selectExpr(
        "key.*",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in _METRIC_COLUMNS
            for side in ("old", "new")
        ),
    )
    return changes.orderBy(
        "analysis", expr("abs(new_pct - old_pct)").desc(), *changes.columns[1:]
    )


def _read_keyed_metrics(report: Version, analyses: list[str], side: str) -> DataFrame:
    """Read each report row as a ``key`` struct and a metrics struct aliased to ``side``."""
    stacked = stack_results({name: report.read(name) for name in analyses})
    key = struct(*(name for name in stacked.columns if name not in _METRIC_COLUMNS))
    return stacked.select(key.alias("key"), struct(*_METRIC_COLUMNS).alias(side))
