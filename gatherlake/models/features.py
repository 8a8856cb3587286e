"""Helpers for linear model features declared as named SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add a column per feature and the ``features`` vector. Nulls become 0, so no row is dropped."""
    feature_exprs = [
        f"coalesce(double({sql}), 0D) AS {name}" for name, sql in features.items()
    ]
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(df.selectExpr("*", *feature_exprs))


def linear_score(
    features: Iterable[str], weights: Iterable[float], intercept: float
) -> Column:
    """Build a column expression for a fitted linear model, so scoring needs no feature vectors."""
    terms = (F.col(name) * float(weight) for name, weight in zip(features, weights))
    return sum(terms, F.lit(intercept))
