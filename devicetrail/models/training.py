"""Shared model utilities: data splits, logistic regression scoring and test metrics."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from devicetrail.plans.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

TRAIN, TEST, UNKNOWN = "train", "test", "unknown"


@dataclass(frozen=True)
class Predictions:
    """A model's predictions for all rows, with its test metrics in ``quality``."""

    rows: DataFrame
    quality: dict[str, float | None]

    def logged(self, model_name: str) -> DataFrame:
        """Log the test metrics and return the predictions."""
        log.info("Test quality of the %s: %s", model_name, self.quality)
        return self.rows


def in_split(name: str) -> Column:
    """Return whether a row's ``data_split`` equals ``name``."""
    return col("data_split") == name


def fit_and_score_binary(
    examples: DataFrame,
    label_col: str,
    score_col: str,
    estimator: LogisticRegression,
    penalty: float,
) -> Predictions:
    """Fit a binary classifier and replace ``features`` with its score in ``score_col``.

    The score is the probability that the boolean ``label_col`` is true. The model is fitted on the
    training split only. ``penalty`` is the L2 regularization strength relative to the total loss,
    so its effect decreases as the training set grows. If the training set does not contain both
    classes, every row gets its smoothed positive rate.
    """
    train_df = examples.filter(in_split(TRAIN))
    num_rows, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    numeric_label = col(label_col).cast("double").alias("label")
    if 0 < num_positives < num_rows:
        params = {
            estimator.regParam: penalty / num_rows,
            estimator.rawPredictionCol: "",
        }
        model = estimator.fit(train_df.select("features", numeric_label), params)
        scored = model.transform(examples).withColumn(
            score_col, vector_to_array("probability")[1]
        )
    else:
        scored = examples.withColumn(
            score_col, lit((num_positives + 1) / (num_rows + 2))
        )

    scored, metrics = materialize_with_metrics(
        scored.select(*examples.drop("features").columns, score_col),
        test_rows=count_if(in_split(TEST)),
        positive_rate=avg(when(in_split(TEST), numeric_label)),
        mean_score=avg(when(in_split(TEST), col(score_col))),
    )
    auc = None
    if 0 < (metrics["positive_rate"] or 0) < 1:
        test_df = scored.filter(in_split(TEST)).select(score_col, numeric_label)
        auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            test_df
        )
    return Predictions(scored, metrics | {"area_under_roc": auc})
