"""Logistic regression on categorical features, for predicting probabilities and amounts."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources import files
from tillwise.sources.literals import create_literal_table
from tillwise.sources.scratch import checkpoint

# Feature hashing keeps the model size fixed regardless of cardinality and handles unseen categories.
NUM_HASHED_FEATURES = 2**15

# Standard deviation of the prior on each coefficient, in log odds.
PRIOR_STDDEV = 0.3

# More iterations only refine the coefficients of rare categories and do not improve the ranking.
ITERATIONS = 30

CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class RateModel:
    """Models the mean of a target as a fraction of `scale`.

    For probabilities the scale is 1. For amounts it is the maximum value, so nothing is clipped; most fractions
    are then small, and the model behaves like a regularised Poisson regression with a log link.
    """

    regression: LogisticRegressionModel
    features: Sequence[str]
    scale: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], target: str
    ) -> RateModel:
        """Fit the model on all rows, pre-aggregating those with identical features to keep iterations cheap."""
        target_col = F.col(target).cast("double")
        grouped_df = checkpoint(
            train_df.groupBy(*_as_categories(features)).agg(
                F.count(target_col).cast("double").alias("rows"),
                F.greatest(F.sum(target_col), F.lit(0.0)).alias("total"),
                (F.var_pop(target_col) * F.count(target_col)).alias("scatter"),
                F.max(target_col).alias("largest"),
            )
        )
        summary = grouped_df.agg(
            F.count("*"),
            F.sum("rows"),
            F.sum("total"),
            F.sum("scatter"),
            F.max("largest"),
        ).first()
        num_groups, num_rows, target_sum, sum_squares, target_max = (
            stat or 0 for stat in summary
        )
        scale = max(target_max, 1.0)
        # Scaled amounts have lower variance than binary outcomes with the same mean, so they need less regularisation.
        # Only within-group variance counts as noise; one pseudo-observation keeps the estimate above zero.
        mean = (target_sum / scale + 0.5) / (num_rows + 1)
        dispersion = min(
            1.0,
            (sum_squares / scale**2 / (mean * (1 - mean)) + 1)
            / (max(num_rows - num_groups, 0) + 1),
        )

        # A featureless pseudo-observation at the mean keeps the fit defined on empty or single-class data.
        prior_df = create_literal_table(
            train_df.sparkSession, [(1.0, mean)], "rows double, hits double"
        )
        grouped_df = grouped_df.withColumn("hits", F.col("total") / scale).unionByName(
            prior_df, allowMissingColumns=True
        )
        # Deterministic partitioning and row order make the fit reproducible.
        category_cols = _category_names(features)
        grouped_df = grouped_df.repartition(
            num_groups // CELLS_PER_TASK + 1, *category_cols
        ).sortWithinPartitions(*category_cols)
        weights = F.array(F.col("rows") - F.col("hits"), F.col("hits"))
        labeled_df = _hash_features(grouped_df, features).select(
            "hashed", F.posexplode(weights).alias("label", "weight")
        )
        regression = LogisticRegression(
            featuresCol="hashed",
            weightCol="weight",
            regParam=dispersion / PRIOR_STDDEV**2 / (num_rows + 1),
            standardization=False,
            maxIter=ITERATIONS,
        )
        return cls(
            regression.fit(labeled_df.where(F.col("weight") > 0)), list(features), scale
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return `df` with the prediction appended as `output_col`."""
        scored_df = self.regression.transform(
            _hash_features(
                df.select("*", *_as_categories(self.features)), self.features
            )
        )
        return scored_df.select(
            *df.columns,
            (vector_to_array(F.col("probability"))[1] * self.scale).alias(output_col),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.regression.write().overwrite().save(f"{path}/regression")
        files.write_text(
            spark,
            f"{path}/inputs.json",
            json.dumps({"features": self.features, "scale": self.scale}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RateModel:
        metadata = json.loads(files.read_text(spark, f"{path}/inputs.json"))
        return cls(LogisticRegressionModel.load(f"{path}/regression"), **metadata)


def _category_names(features: Sequence[str]) -> list[str]:
    return [f"{name}_category" for name in features]


def _as_categories(features: Sequence[str]) -> list[Column]:
    """Cast features to strings, prefixing non-null values so that null gets a distinct category."""
    return [
        F.coalesce(
            F.concat(F.lit("="), F.col(name).cast("string")), F.lit("missing")
        ).alias(category_col)
        for name, category_col in zip(features, _category_names(features))
    ]


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_category_names(features),
        outputCol="hashed",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df)
