"""Split payment traffic into a few interpretable segments by failure rate."""

from collections.abc import Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, dense_rank, desc, lit

from payrel.functions.clock import HOURS
from payrel.operators.tallies import aggregate_star
from payrel.star import Star
from payrel.workspace import checkpoint

LABEL_COLUMNS = ("bank_name", "mode_name", "device")
SEGMENT_KEYS = (*LABEL_COLUMNS, "hour")


def learn_failure_segments(star: Star, max_depth: int = 4) -> DataFrame:
    """Assign each (bank, mode, device, hour) group to one of at most 2^``max_depth`` segments.

    The segments are the leaves of a regression tree on the groups' failure rates, weighted by
    payment count. They are numbered by descending failure rate, and each ``rule`` describes the
    leaf's decision path, e.g. 'mode_name in (Portal) and hour 0-2'.
    """
    counts = checkpoint(
        aggregate_star(star, *SEGMENT_KEYS).selectExpr(
            *SEGMENT_KEYS, "total", "failed", "failed / total AS label"
        )
    )
    max_cardinality = max(counts.agg(*map(count_distinct, SEGMENT_KEYS)).first())
    if max_cardinality < 2:
        leaves = counts.withColumn("leaf", lit(0.0))
        rules = [""]
    else:
        index_cols = [f"{column}_code" for column in LABEL_COLUMNS]
        stages = [
            StringIndexer(
                inputCols=list(LABEL_COLUMNS),
                outputCols=index_cols,
                stringOrderType="alphabetAsc",
            ),
            VectorAssembler(inputCols=[*index_cols, "hour"], outputCol="features"),
            DecisionTreeRegressor(
                weightCol="total",
                leafCol="leaf",
                maxDepth=max_depth,
                maxBins=max_cardinality,
                seed=0,
            ),
        ]
        model = Pipeline(stages=stages).fit(counts)
        indexer, _, tree = model.stages
        all_values = dict(
            zip(
                SEGMENT_KEYS,
                [*map(list, indexer.labelsArray), list(HOURS)],
                strict=True,
            )
        )
        rules = list(
            _extract_leaf_rules(tree._java_obj.rootNode(), all_values, all_values)
        )
        leaves = model.transform(counts)

    leaf_window = Window.partitionBy("leaf")
    rank_window = Window.orderBy(desc("segment_rate"), "leaf")
    return (
        leaves.withColumn(
            "segment_rate",
            F.sum("failed").over(leaf_window) / F.sum("total").over(leaf_window),
        )
        .withColumn("segment", dense_rank().over(rank_window))
        .withColumn("rule", lit(rules)[col("leaf").cast("int")])
        .select(*SEGMENT_KEYS, "total", "failed", "segment", "segment_rate", "rule")
    )


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return the payment count, failure rate and rule of each learned segment."""
    return (
        assignments.groupBy("segment", "segment_rate", "rule")
        .agg(F.sum("total").alias("total"))
        .select("segment", "total", "segment_rate", "rule")
        .orderBy("segment")
    )


def _extract_leaf_rules(
    node: JavaObject, allowed: dict[str, list], all_values: Mapping[str, list]
) -> Iterator[str]:
    """Yield leaf rules left to right, given the ``allowed`` feature values that reach ``node``."""
    if node.getClass().getSimpleName() == "LeafNode":
        constrained_keys = (
            key for key in SEGMENT_KEYS if allowed[key] != all_values[key]
        )
        yield " and ".join(
            _format_condition(key, allowed[key], all_values[key])
            for key in constrained_keys
        )
        return
    split = node.split()
    key = SEGMENT_KEYS[split.featureIndex()]
    if key == "hour":
        left_values = {hour for hour in HOURS if hour <= split.threshold()}
    else:
        left_values = {all_values[key][int(index)] for index in split.leftCategories()}
    for child, is_left in ((node.leftChild(), True), (node.rightChild(), False)):
        child_values = [
            value for value in allowed[key] if (value in left_values) == is_left
        ]
        yield from _extract_leaf_rules(child, allowed | {key: child_values}, all_values)


def _format_condition(key: str, allowed: list, all_values: list) -> str:
    """Format the allowed values as an hour range, or the shorter of an 'in' or 'not in' list."""
    if key == "hour":
        return f"hour {allowed[0]}-{allowed[-1]}"
    excluded = [value for value in all_values if value not in allowed]
    operator, operands = (
        ("in", allowed) if len(allowed) <= len(excluded) else ("not in", excluded)
    )
    return f"{key} {operator} ({'; '.join(operands)})"
