"""Shared model fitting helpers: regression on a few features, and per-viewer or per-title offsets.

Only coefficients are collected to the driver. Per-viewer and per-title values stay in DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.operators.ordering import number_rows
from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import stage

# Just enough L2 regularisation to stabilise the fit when features are collinear.
_RIDGE_PENALTY = 1e-4


def build_sparse_vectors(feature_values: DataFrame, *keys: str) -> DataFrame:
    """Build one sparse ``features`` vector per key from long-format ``feature``/``value`` rows.

    The feature index is kept in a DataFrame, so it scales to any number of features.
    """
    feature_index = number_rows(
        feature_values.select("feature").distinct(), ["feature"], "number"
    )
    entry = F.struct((F.col("number") - 1).alias("index"), "value")
    entries = F.sort_array(F.collect_list(entry))
    # Parsing VectorUDT's internal struct from JSON is the only UDF-free way to get a sparse vector.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(feature_index.count()).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    vector = F.from_json(
        F.to_json(F.struct(vector_struct.alias("v"))),
        StructType().add("v", VectorUDT()),
    )
    indexed = skew_safe_join(feature_values, feature_index, "feature")
    return indexed.groupBy(*keys).agg(vector["v"].alias("features"))


def add_linear_estimate(
    df: DataFrame, training: DataFrame, default: float
) -> DataFrame:
    """Regress ``label`` on ``features`` in ``training`` and add the ``estimate`` to ``df``."""
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return df.withColumn(
            "estimate", F.lit(default if min_label is None else min_label)
        )
    return (
        LinearRegression(regParam=_RIDGE_PENALTY, predictionCol="estimate")
        .fit(training)
        .transform(df)
    )


def with_missing_indicator(value: Column) -> list[Column]:
    """Encode a nullable number as two features: its value and a missing-value indicator."""
    return [value, value.isNull()]


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def fit_linear_score(
    training: DataFrame,
    label: Column,
    features: Sequence[Column],
    default: float,
    logistic: bool = False,
) -> Column:
    """Fit a linear or logistic regression and return its linear score as an expression.

    Booleans are cast to 0 or 1, and nulls become 0. Without training rows the score is ``default``.
    """
    label = label.cast("double")
    min_label, max_label = training.agg(F.min(label), F.max(label)).first()
    if min_label is None:
        return F.lit(default)
    inputs = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    vector = array_to_vector(F.array(*inputs))
    examples = training.select(label.alias("label"), vector.alias("features"))
    if logistic:
        model = LogisticRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
        ).fit(examples)
    elif min_label == max_label:
        return F.lit(min_label)
    else:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    terms = (
        value * float(weight)
        for value, weight in zip(inputs, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))


def add_group_offsets(
    df: DataFrame,
    shrinkage: Mapping[tuple[str, ...], float],
    residual: Column,
    weight: Column,
) -> DataFrame:
    """Adjust each row's ``score`` by regularised group offsets fitted on the ``training`` rows.

    ``shrinkage`` maps grouping keys to penalties and is applied in order. A group's offset is
    ``sum(residual) / (sum(weight) + penalty)``, so it shrinks towards zero for small groups and is
    zero for groups without training rows. ``df`` is read twice and should be staged.
    """
    for step, (group_cols, penalty) in enumerate(shrinkage.items()):
        if step:
            df = stage(df)
        offset = (F.sum(residual) / (F.sum(weight) + penalty)).alias("offset")
        offsets = df.filter("training").groupBy(*group_cols).agg(offset)
        df = (
            skew_safe_join(df, offsets, group_cols, "left")
            .withColumn("score", F.col("score") + F.coalesce("offset", F.lit(0.0)))
            .drop("offset")
        )
    return df
