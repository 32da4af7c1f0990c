"""Categorical feature encoding for Spark ML, and the multiplicative failure model built on it.

The models train on aggregated counts with one row per feature combination. These are sufficient
statistics, so fitting scans the payments once regardless of the number of iterations.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, explode, lit

from payrel.workspace import checkpoint, collect_small

TERMS_COLUMN = "terms"


def build_term(name: str, *levels: Column) -> Column:
    """Encode a feature as a string, e.g. 'bank=7'. Multiple levels form an interaction term."""
    return concat_ws("=", lit(name), *(level.cast("string") for level in levels))


def build_terms(levels: Mapping[str, Column]) -> Column:
    """Build the ``terms`` array column, with one term per entry in ``levels``."""
    return array(*(build_term(name, level) for name, level in levels.items())).alias(
        TERMS_COLUMN
    )


def build_vocabulary(df: DataFrame) -> list[str]:
    """Collect the sorted distinct terms. Their number is bounded by the lookup table sizes."""
    term_rows = collect_small(
        df.select(explode(TERMS_COLUMN)).distinct(), "model terms"
    )
    return sorted(term for (term,) in term_rows)


def with_features(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add a sparse multi-hot ``features`` vector, ignoring out-of-vocabulary terms."""
    encoder = CountVectorizerModel.from_vocabulary(
        list(vocabulary), TERMS_COLUMN, "features"
    )
    return encoder.transform(df)


def fit_factors(
    counts: DataFrame, vocabulary: Sequence[str], reg_param: float, tolerance: float
) -> tuple[float, dict[str, float]]:
    """Fit a Poisson regression to failure counts and return the base rate and per-term factors.

    ``reg_param`` is the L2 penalty that shrinks factors towards 1, as a fraction of total failures.
    """
    training_data = with_features(counts, vocabulary).selectExpr(
        "features", "CAST(failed AS DOUBLE) AS label", "ln(total) AS exposure"
    )
    model = GeneralizedLinearRegression(
        family="poisson",
        offsetCol="exposure",
        regParam=reg_param,
        tol=tolerance,
        maxIter=50,
    ).fit(checkpoint(training_data))
    factors = zip(vocabulary, map(math.exp, model.coefficients), strict=True)
    return math.exp(model.intercept), dict(factors)
