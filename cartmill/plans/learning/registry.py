"""Persistence of models and their evaluation metrics in a store."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.operators.frames import cached
from cartmill.sources.store import Store

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2025, 10, 1)


def publish(out: Store, name: str, metrics: DataFrame) -> None:
    """Commit a model's metrics together with the job's other outputs, then log the metrics."""
    metrics_row = out.replace(f"{name}_quality", metrics).first()
    out.commit()
    log.info(
        "published %s in %s with the quality %s", name, out.root, metrics_row.asDict()
    )


def fit_classifier(
    out: Store, name: str, examples: DataFrame, neutral_features: DataFrame, **params
) -> LogisticRegressionModel:
    """Fit and save a logistic regression on ``features`` and a boolean ``label``.

    ``neutral_features`` is a single row that is added once per label as a prior, so the model is
    usable even when the training set is small or contains only one class.
    """
    prior = neutral_features.select(
        "features", F.explode(F.lit([False, True])).alias("label")
    )
    df = examples.select(*prior.columns).unionByName(prior)
    with cached(df.withColumn("label", F.col("label").cast("int"))) as train_df:
        model = LogisticRegression(**params).fit(train_df)
    model_dir = f"{name}_model/{uuid.uuid4().hex}"
    model.save(f"{out.root}/{model_dir}")
    out.progress[f"{name}_model"] = model_dir
    return model


def load_classifier(store: Store, name: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(
        f"{store.root}/{store.progress[f'{name}_model']}"
    )


def with_probability(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``features`` with the predicted ``probability`` of the positive class."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(df).select(*df.drop("features").columns, probability)


def evaluate_classifier(scored: DataFrame, label: str) -> DataFrame:
    """Compute the area under the ROC curve over labelled rows."""
    labelled = scored.select(
        F.col(label).cast("double").alias("label"), "probability"
    ).dropna()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    has_both_classes = F.min("label") < F.max("label")
    return labelled.agg(
        F.count("*").alias("held_out_rows"),
        F.when(has_both_classes, auc).alias("area_under_roc"),
    )
