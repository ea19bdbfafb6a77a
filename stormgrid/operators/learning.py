"""Lightweight regression and classification, each fitted in one pass without sampling.

Feature hashing keeps the model size independent of the data size and safely handles values that
were not seen during training.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, lit

from stormgrid.operators.joins import skew_join

_CATEGORY_FEATURES = 512
_WORD_FEATURES = 2**16
_RIDGE_REG_PARAM = 0.01
# Shrinkage prior: a group with this many rows is corrected by half its mean residual.
_GROUP_PRIOR_ROWS = 10
# Rounding is far finer than model error, but far coarser than noise from summation order.
_DECIMALS = 6


def fit_predict_regression(
    training: DataFrame,
    wanted: DataFrame,
    target: Column,
    numbers: Mapping[str, Column],
    categories: Mapping[str, Column],
    group: str,
    untrained: float,
) -> DataFrame:
    """Add a ``prediction`` of ``target`` to ``wanted``, or ``untrained`` if ``training`` is empty.

    Fits a ridge regression on the nullable features in ``numbers`` and ``categories``, then adds
    the mean residual of each ``group``, shrunk towards zero for groups with few rows.
    """
    if training.isEmpty():
        return wanted.withColumn("prediction", lit(untrained))

    categorical_cols = {
        f"_{name}": value.cast("string") for name, value in categories.items()
    }
    numeric_cols = {
        f"_{name}": coalesce(value, lit(0.0)) for name, value in numbers.items()
    }
    null_flags = {
        f"_no_{name}": value.isNull().cast("double") for name, value in numbers.items()
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="_categories",
        numFeatures=_CATEGORY_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=["_categories", *numeric_cols, *null_flags], outputCol="_features"
    )

    def with_features(df: DataFrame) -> DataFrame:
        return assembler.transform(
            hasher.transform(
                df.withColumns(categorical_cols | numeric_cols | null_flags)
            )
        )

    examples = with_features(training).withColumn("_target", target)
    model = LinearRegression(
        featuresCol="_features",
        labelCol="_target",
        regParam=_RIDGE_REG_PARAM,
        solver="normal",
    ).fit(examples)

    shrunk_residual = F.sum(col("_target") - col("prediction")) / (
        count("*") + _GROUP_PRIOR_ROWS
    )
    corrections = (
        model.transform(examples)
        .groupBy(group)
        .agg(shrunk_residual.alias("_correction"))
    )
    corrected_prediction = col("prediction") + coalesce("_correction", lit(0.0))
    predictions = model.transform(with_features(wanted)).select(
        *wanted.columns, "prediction"
    )
    return skew_join(predictions, corrections, [group], "left").select(
        *wanted.columns, F.round(corrected_prediction, _DECIMALS).alias("prediction")
    )


def fit_predict_classification(
    training: DataFrame,
    wanted: DataFrame,
    label: str,
    words: Column,
    labels: Sequence[str],
) -> DataFrame:
    """Fit naive Bayes on ``words`` and add a ``prediction``, one of ``labels``, to ``wanted``."""
    examples = training.filter(col(label).isin(*labels))
    classes = sorted(row[label] for row in examples.select(label).distinct().collect())
    if not classes:
        return wanted.withColumn("prediction", lit(labels[0]))

    hasher = HashingTF(
        inputCol="_words",
        outputCol="_features",
        numFeatures=_WORD_FEATURES,
        binary=True,
    )
    indexed_examples = examples.withColumn(
        "_label", array_position(lit(classes), col(label)) - 1
    )
    # Most hashed features never occur, so the default smoothing of 1 would dominate the counts.
    model = NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=0.01).fit(
        hasher.transform(indexed_examples.withColumn("_words", words))
    )
    predictions = model.transform(hasher.transform(wanted.withColumn("_words", words)))
    predicted_label = lit(classes)[col("prediction").cast("int")]
    return predictions.select(*wanted.columns, predicted_label.alias("prediction"))
