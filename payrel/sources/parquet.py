"""Read tables stored at ``<base_path>/<table>.parquet``, as a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from payrel.schema import FEED, ID, LOOKUPS, ROW_ID, Table
from payrel.star import Star

_LAKE_LOOKUPS_SCHEMA = (
    "entry_id bigint, label string, os_version string, table_name string"
)


def table_path(base_path: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{base_path}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(table.ddl).parquet(table_path(base_path, table.name))


def read_star(spark: SparkSession, base_path: str) -> Star:
    """Read the seven tables of the star schema."""
    return Star(lambda table: read_table(spark, base_path, table))


def read_feed(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the gateway messages as a batch DataFrame."""
    return read_table(spark, base_path, FEED)


def read_lake(spark: SparkSession, base_path: str) -> Star:
    """Read the star schema, including ``row_id``, from the ``lake_`` tables.

    All four lookups are stored in a single table.
    """

    def read_lake_table(name: str, ddl: str) -> DataFrame:
        reader = spark.read.schema(f"{ROW_ID} {ID}, {ddl}")
        return reader.parquet(table_path(base_path, f"lake_{name}"))

    def load_table(table: Table) -> DataFrame:
        if table not in LOOKUPS:
            return read_lake_table(table.name, table.ddl)
        lookup_df = read_lake_table("lookups", _LAKE_LOOKUPS_SCHEMA).where(
            f"table_name = '{table.name}'"
        )
        return lookup_df.select(lookup_df.columns[: 1 + len(table.fields)]).toDF(
            ROW_ID, *table.columns
        )

    return Star(load_table)
