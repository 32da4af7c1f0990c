"""Container for the seven star schema DataFrames used by the analyses."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame

from payrel import schema
from payrel.schema import Table


class Star:
    """The payments fact table and its six dimensions, each loaded lazily on first access.

    ``summaries`` are optional precomputed payment aggregates. A job that runs many
    queries sets them so that it scans the payments only once.
    """

    def __init__(
        self,
        load_table: Callable[[Table], DataFrame],
        summaries: Sequence[DataFrame] = (),
    ):
        self._open_table = cache(load_table)
        self.summaries = tuple(summaries)

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> "Star":
        """Build a ``Star`` from DataFrames keyed by table name."""
        return cls(lambda table: dataframes[table.name])

    def replacing(self, **overrides: DataFrame) -> "Star":
        """Return a new ``Star`` with the named tables replaced."""
        return Star(
            lambda table: (
                overrides[table.name] if table.name in overrides else self[table]
            )
        )

    def with_summaries(self, summaries: Sequence[DataFrame]) -> "Star":
        """Return a new ``Star`` with the same tables and the given payment aggregates."""
        return Star(self.__getitem__, summaries)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @property
    def txns(self) -> DataFrame:
        return self[schema.TXNS]

    @property
    def users(self) -> DataFrame:
        return self[schema.USERS]

    @property
    def merchants(self) -> DataFrame:
        return self[schema.MERCHANTS]

    @property
    def banks(self) -> DataFrame:
        return self[schema.BANKS]

    @property
    def modes(self) -> DataFrame:
        return self[schema.MODES]

    @property
    def devices(self) -> DataFrame:
        return self[schema.DEVICES]

    @property
    def reasons(self) -> DataFrame:
        return self[schema.REASONS]
