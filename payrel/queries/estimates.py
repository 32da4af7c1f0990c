"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from payrel.operators import amounts, sketches
from payrel.sources.parquet import read_star


def approx_users_hit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct paying users and users with a failure, per bank and month and overall."""
    return sketches.approx_users_hit(read_star(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment amount quantiles per bank, mode and status."""
    return amounts.amount_quantiles(read_star(spark, folder))


APPROX_AMOUNT_QUANTILES_SQL = """
SELECT * EXCLUDE (sorted), sorted[(50 * txns + 99) // 100] AS p50,
       sorted[(90 * txns + 99) // 100] AS p90, sorted[(99 * txns + 99) // 100] AS p99
FROM (SELECT bank_name, mode_name, status, count(*) AS txns, list_sort(list(amount)) AS sorted
      FROM txns NATURAL JOIN banks NATURAL JOIN payment_modes GROUP BY ALL)"""


def approx_frequent_failers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the users and merchants that each account for more than 0.2% of all failures."""
    return sketches.approx_frequent_failers(read_star(spark, folder).txns)


APPROX_FREQUENT_FAILERS_SQL = """
SELECT kind, id, count(*) AS failed_estimate,
       (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS all_failed
FROM (SELECT unnest(['user', 'merchant']) AS kind, unnest([user_id, merchant_id]) AS id
      FROM txns WHERE status = 'FAILED')
GROUP BY kind, id QUALIFY 500 * failed_estimate > all_failed"""


def dashboard_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 200 weighted payments per bank and mode, for exploring a table of any size."""
    return sketches.dashboard_sample(read_star(spark, folder))
