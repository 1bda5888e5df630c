"""Form factor classification for user agents that are missing from the catalog."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, length, lit, translate, when

from devicetrail.catalog.agents import get_identified_agents
from devicetrail.functions.text import tokenize_agent
from devicetrail.models.training import TEST, TRAIN, UNKNOWN, Predictions, in_split
from devicetrail.plans.layout import repartition_small_input
from devicetrail.plans.scratch import materialize, materialize_with_metrics

_KNOWN = "known_form_factor"
_PREDICTED = "predicted_form_factor"
_TEST_SPLIT_MODULUS = 5
_NUM_HASHED_FEATURES = 1 << 14


def predict_form_factors(catalog: DataFrame, unknown_agents: DataFrame) -> Predictions:
    """Train on the catalog and predict form factors for both catalog and unknown user agents.

    User agents whose length is divisible by five are held out for testing. The test metrics
    include ``accuracy`` and the ``baseline_accuracy`` of always predicting the majority class.
    """
    is_test = length("user_agent") % _TEST_SPLIT_MODULUS == 0
    labelled = (
        get_identified_agents(catalog, "form_factor")
        .filter(col("form_factor") != "")
        .select("user_agent", when(is_test, TEST).otherwise(TRAIN), "form_factor")
        .toDF("user_agent", "data_split", _KNOWN)
    )
    unlabelled = unknown_agents.withColumn("data_split", lit(UNKNOWN))
    agents = materialize(labelled.unionByName(unlabelled, allowMissingColumns=True))

    predictions, majority_class = _fit_and_predict(repartition_small_input(agents))

    def accuracy(prediction):
        return avg(when(in_split(TEST), col(_KNOWN).eqNullSafe(prediction).cast("int")))

    return Predictions(
        *materialize_with_metrics(
            predictions.select(*agents.columns, _PREDICTED),
            test_rows=count_if(in_split(TEST)),
            accuracy=accuracy(col(_PREDICTED)),
            baseline_accuracy=accuracy(majority_class),
        )
    )


def _fit_and_predict(agents: DataFrame) -> tuple[DataFrame, str | None]:
    """Fit a softmax model on training tokens; return all predictions and the majority class.

    Feature hashing uses every token without building a vocabulary. Standardization is disabled
    because it would give the largest weights to rare tokens, such as version numbers.
    """
    agents = agents.withColumn(
        "words", tokenize_agent(translate("user_agent", "/", " "))
    )
    train_df = agents.filter(in_split(TRAIN))

    indexer = StringIndexer(inputCol=_KNOWN, outputCol="label").fit(train_df)
    majority_class = next(iter(indexer.labels), None)
    if len(indexer.labels) < 2:
        return (
            agents.withColumn(_PREDICTED, lit(majority_class).cast("string")),
            majority_class,
        )

    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
        ),
        LogisticRegression(
            family="multinomial", regParam=0.001, standardization=False, maxIter=20
        ),
        IndexToString(
            inputCol="prediction", outputCol=_PREDICTED, labels=indexer.labels
        ),
    ]
    return (
        Pipeline(stages=stages).fit(indexer.transform(train_df)).transform(agents),
        majority_class,
    )
