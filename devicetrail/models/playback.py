"""Playback failure risk model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from devicetrail.functions.capabilities import os_label
from devicetrail.functions.events import is_failure, is_play, typed_device_agent
from devicetrail.functions.times import WEEK, add_seconds
from devicetrail.models.training import TEST, TRAIN, Predictions, fit_and_score_binary
from devicetrail.operators.events import deduplicate_events
from devicetrail.operators.lookup import lookup_user_agent
from devicetrail.plans.scratch import materialize

_CAPABILITIES = (
    "brand_name",
    "form_factor",
    "device_os",
    "device_os_version",
    "video_codecs",
)
_NUM_HASHED_FEATURES = 1 << 16


def score_failure_risk(events: DataFrame, catalog: DataFrame) -> Predictions:
    """Train on all but the latest week, and predict the failure probability of every play.

    The model is a logistic regression on video, device and header features. Feature values are
    hashed, so values unseen in training contribute nothing to the score.
    """
    test_start = events.agg(add_seconds(F.max("received_at"), -WEEK)).scalar()
    plays = lookup_user_agent(
        events.filter(is_play()), catalog, typed_device_agent(), _CAPABILITIES
    )
    labelled = plays.select(
        "event_id",
        when(col("received_at") > test_start, TEST)
        .otherwise(TRAIN)
        .alias("data_split"),
        is_failure().alias("is_failure"),
        _feature_hashes().alias("traits"),
    )
    examples = materialize(deduplicate_events(labelled))
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    # Disable standardization so that regularization shrinks the weights of rare values the most.
    estimator = LogisticRegression(standardization=False, maxIter=20, tol=1e-4)
    featurized = hashing_tf.transform(examples).drop("traits")
    return fit_and_score_binary(
        featurized, "is_failure", "failure_probability", estimator, penalty=10
    )


def _feature_hashes() -> Column:
    features = (
        "video_id",
        "outcome",
        "device_id",
        "brand_name",
        "form_factor",
        "device_os",
        os_label(),
        "video_codecs",
        "save_data",
        "accept",
        "accept_encoding",
        col("x_operamini_phone_ua") != "",
        col("x_ucbrowser_device_ua") != "",
    )
    return array(
        *(F.hash(lit(index), feature) for index, feature in enumerate(features))
    )
