"""Id generation and uniform sampling from tables of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from payrel.functions.draws import SeededRandom
from payrel.operators.joins import broadcast_if_small
from payrel.operators.ordering import with_row_index
from payrel.workspace import stage_to_parquet

# Up to this many choices are inlined in the query plan; larger sets are joined by row index.
MAX_INLINE_CHOICES = 100
ROWS_PER_TASK = 2_000_000
_MIN_ROWS_PER_TASK = 20_000


def generate_ids(spark: SparkSession, column: str, count: int) -> DataFrame:
    """Generate ids 1 to ``count``, partitioned to use the whole cluster and limit file size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_TASK
    )
    num_partitions = max(parallelism, count // ROWS_PER_TASK + 1)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(column)


def with_random_choice(
    df: DataFrame, choices: DataFrame, rng: SeededRandom
) -> DataFrame:
    """Add a value sampled uniformly from ``choices`` to each row, or null if there are none.

    ``choices`` must have a single column of distinct values. Each row samples an index into the
    sorted values, so all three lookup strategies (integer offset, inline array and join) give the
    same result. Only the join may require a shuffle.
    """
    column, data_type = choices.dtypes[0]
    count, min_value, max_value = choices.selectExpr(
        "count(*)", f"min({column})", f"max({column})"
    ).first()
    index = rng.below(column, count)
    if isinstance(min_value, int) and max_value - min_value + 1 == count:
        return df.withColumn(column, index + min_value)
    if count <= MAX_INLINE_CHOICES:
        values = lit(sorted(value for (value,) in choices.collect()))
        return df.withColumn(
            column, rng.one_of(column, values.cast(f"array<{data_type}>"))
        )
    indexed_choices = broadcast_if_small(
        stage_to_parquet(with_row_index(choices, [column], "_position"))
    )
    return (
        df.withColumn("_position", index)
        .join(indexed_choices, "_position")
        .drop("_position")
    )
