"""A quality classifier based on co-training (Blum and Mitchell, "Combining Labeled and Unlabeled Data", 1998).

One classifier uses a document's content and the other its metadata. In each exchange (co-training round), both
score the whole corpus on Spark, and each one's most confident predictions on unlabelled documents become
pseudo-labels for the other. Finally, both are calibrated on held-out labels and their log odds are combined. Only
the examples are collected to the driver: up to `max_labelled` rows, plus at most `per_exchange` per view and round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.logistic import Features, LogisticModel, sigmoid
from tillwise.llm.quality_views import VIEWS, extract_features
from tillwise.sources.scratch import checkpoint, release_checkpoints

# Every n-th labelled document of each class is held out for calibration.
CALIBRATION_STRIDE = 4


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    origin_cols: Sequence[str] = ("source", "lang"),
    min_score: float = 0.5,
    **fit_kwargs,
) -> DataFrame:
    """Return (doc_id, score, keep, content_score, metadata_score) for every row of (doc_id, text, *origin_cols).

    `labels` has columns (doc_id, quality), with 1 for good and 0 for bad. Each score is the probability that the
    document is good. `fit_kwargs` are passed to `QualityClassifier.fit`.

    A text that is null or has no words scores 0. A null origin is treated as a regular category. Null labels are
    ignored, and multiple labels for one id are averaged. With no labels, every text with words scores 0.5. Ids are
    passed through, including nulls and duplicates, and other columns are ignored.
    """
    views = checkpoint(extract_features(docs, origin_cols))
    scores = QualityClassifier.fit(views, labels, **fit_kwargs).score(views)
    return scores.select(
        "doc_id",
        "score",
        (F.col("score") >= min_score).alias("keep"),
        *scores.columns[2:],
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A co-trained model with a classifier, a calibration and a count of received pseudo-labels for each view."""

    classifiers: dict[str, LogisticModel]
    calibrations: dict[str, LogisticModel]
    combination: LogisticModel | None
    received: dict[str, int]

    @classmethod
    def fit(
        cls,
        views: DataFrame,
        labels: DataFrame,
        max_labelled: int = 10_000,
        exchanges: int = 3,
        per_exchange: int = 500,
        min_confidence: float = 0.9,
    ) -> QualityClassifier:
        """Fit the model on the checkpointed output of `quality_views.extract_features`.

        Each view pseudo-labels good and bad documents in the same ratio as the labelled data, using only
        predictions with a probability of at least `min_confidence`. Ties are broken by the smaller id.
        """
        views = views.where(F.col("has_words") & F.col("doc_id").isNotNull())
        targets = (
            labels.groupBy("doc_id")
            .agg(F.avg("quality").cast("double").alias("target"))
            .dropna()
        )
        sampled = (
            targets.join(views, "doc_id", "semi")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_labelled)
        )
        labelled = _collect_examples(
            views, sampled.withColumn("learner", F.lit(""))
        ).sort_by("target")
        if not len(labelled):
            return cls({}, {}, None, {})
        held_out = (
            np.arange(len(labelled)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
        )
        train_set = labelled.filter(~held_out)
        calibration_set = labelled.filter(held_out) if held_out.any() else labelled

        n_positive = round(per_exchange * pc.mean(labelled["target"]).as_py())
        examples = dict.fromkeys(VIEWS, train_set)
        classifiers = _train_classifiers(examples)
        used_ids = targets.select("doc_id")
        for _ in range(exchanges):
            pseudo_labels = _select_pseudo_labels(
                views,
                classifiers,
                used_ids,
                {1: n_positive, 0: per_exchange - n_positive},
                min_confidence,
            )
            if not len(new_examples := _collect_examples(views, pseudo_labels)):
                break
            used_ids = used_ids.union(pseudo_labels.select("doc_id"))
            for view in VIEWS:
                examples[view] = pa.concat_tables(
                    [examples[view], new_examples.filter(pc.field("learner") == view)]
                )
            classifiers = _train_classifiers(examples)
        pseudo_label_counts = {
            view: len(examples[view]) - len(train_set) for view in VIEWS
        }
        return cls(
            classifiers, *_calibrate(classifiers, calibration_set), pseudo_label_counts
        )

    def score(self, views: DataFrame) -> DataFrame:
        """Return (doc_id, score, content_score, metadata_score) for every row of `quality_views.extract_features`."""
        classifiers = self.classifiers
        calibrations = self.calibrations
        combination = self.combination
        score_cols = ["score", *(f"{view}_score" for view in VIEWS)]

        def score_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                log_odds = np.zeros((len(score_cols), len(batch)))
                if combination:
                    raw_log_odds = _log_odds(classifiers, batch)
                    log_odds[1:] = [
                        calibrations[view].log_odds(Features.dense(raw_log_odds[view]))
                        for view in VIEWS
                    ]
                    log_odds[0] = combination.log_odds(Features.dense(*log_odds[1:]))
                scores = sigmoid(log_odds) * np.asarray(batch["has_words"])
                yield pa.record_batch(
                    [batch["doc_id"], *scores], names=["doc_id", *score_cols]
                )

        return views.mapInArrow(
            score_views,
            ", ".join(["doc_id long", *(f"{name} double" for name in score_cols)]),
        )


def _collect_examples(views: DataFrame, selected: DataFrame) -> pa.Table:
    """Collect the features for a bounded set of (doc_id, target, learner), deduplicated and in deterministic order."""
    grouped = views.join(F.broadcast(selected), "doc_id").groupBy(
        "doc_id", "target", "learner"
    )
    deduplicated = grouped.agg(F.min(F.struct(*VIEWS)).alias("row"))
    table = deduplicated.select("doc_id", "target", "learner", "row.*").toArrow()
    return pa.table(table.columns, table.column_names).sort_by(
        [("doc_id", "ascending"), ("learner", "ascending")]
    )


def _train_classifiers(examples: dict[str, pa.Table]) -> dict[str, LogisticModel]:
    return {
        view: LogisticModel.fit(
            Features.of(rows[view].combine_chunks()), rows["target"].to_numpy()
        )
        for view, rows in examples.items()
    }


def _log_odds(
    classifiers: dict[str, LogisticModel], batch: pa.RecordBatch
) -> dict[str, np.ndarray]:
    return {
        view: classifier.log_odds(Features.of(batch[view]))
        for view, classifier in classifiers.items()
    }


def _select_pseudo_labels(
    views: DataFrame,
    classifiers: dict[str, LogisticModel],
    used_ids: DataFrame,
    quotas: dict[int, int],
    min_confidence: float,
) -> DataFrame:
    """Return each view's most confident unused documents as (doc_id, target, learner) to train the other view."""

    def predict_log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_log_odds(classifiers, batch)}
            )

    predictions = views.mapInArrow(
        predict_log_odds, "doc_id long, content double, metadata double"
    )
    predictions = checkpoint(predictions.join(used_ids, "doc_id", "anti"))
    selections = []
    for teacher, learner in zip(VIEWS, reversed(VIEWS)):
        for target, quota in quotas.items():
            margin = F.col(teacher) if target else -F.col(teacher)
            confident = predictions.where(
                margin >= math.log(min_confidence / (1 - min_confidence))
            )
            top_k = confident.orderBy(margin.desc(), "doc_id").limit(quota)
            selections.append(
                top_k.select(
                    "doc_id",
                    F.lit(float(target)).alias("target"),
                    F.lit(learner).alias("learner"),
                )
            )
    pseudo_labels = checkpoint(reduce(DataFrame.union, selections))
    release_checkpoints(predictions)
    return pseudo_labels


def _calibrate(
    classifiers: dict[str, LogisticModel], examples: pa.Table
) -> tuple[dict[str, LogisticModel], LogisticModel]:
    """Fit Platt scaling for each view and a logistic regression that combines the calibrated log odds."""
    (batch,) = examples.combine_chunks().to_batches()
    targets = batch["target"].to_numpy()
    # Platt's label smoothing prevents overconfidence when a view perfectly separates the small calibration set.
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    targets = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
        n_negative + 2
    )
    uncalibrated = {
        view: Features.dense(log_odds)
        for view, log_odds in _log_odds(classifiers, batch).items()
    }
    calibrations = {
        view: LogisticModel.fit(uncalibrated[view], targets, penalty=0.01)
        for view in VIEWS
    }
    calibrated = Features.dense(
        *(calibrations[view].log_odds(uncalibrated[view]) for view in VIEWS)
    )
    return calibrations, LogisticModel.fit(calibrated, targets, penalty=0.01)
