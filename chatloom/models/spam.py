"""Spam classification of messages, using logistic regression on hashed terms."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    log2,
    when,
)

from chatloom.analytics.abuse import aggregate_spam_labels
from chatloom.functions.text import terms
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store
from chatloom.sources.tables import read_tables

# Labelled messages whose id is divisible by this are held out of training.
TEST_SPLIT_MODULUS = 5
N_FEATURES = 2**16
REGULARIZATION = 0.005
MAX_ITERATIONS = 20


def with_tokens(messages: DataFrame) -> DataFrame:
    """Add the ``tokens`` input column: the message's terms plus a log2 length-bucket token."""
    length_token = concat(lit("length:"), floor(log2(length("content") + 1)))
    return messages.withColumn("tokens", array_append(terms("content"), length_token))


def train_spam_model(train_df: DataFrame) -> PipelineModel:
    """Fit the model to rows with ``content`` and a boolean ``label``."""
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=N_FEATURES, binary=True
        ),
        LogisticRegression(
            regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, standardization=False
        ),
    ]
    encoded_df = train_df.withColumn("label", col("label").cast("double"))
    return Pipeline(stages=stages).fit(with_tokens(encoded_df))


def score_spam(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each message's ``id`` and spam probability (``score``)."""
    predictions = model.transform(with_tokens(messages))
    return predictions.select(
        "id", vector_to_array(col("probability"))[1].alias("score")
    )


def spam_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on moderator labels, save it, and use it to score every message.

    If the training data does not contain both classes, no model is fitted and every score is 0.5.
    """
    messages, spam_labels = read_tables(spark, data_dir, "messages", "spam_labels")
    split = when(col("id") % TEST_SPLIT_MODULUS == 0, "test").otherwise("train")
    labels = aggregate_spam_labels(spam_labels).withColumn("split", split)
    train_df = materialize(
        messages.join(labels.filter(col("split") == "train"), "id").select(
            "content", "label"
        )
    )
    scores = messages.select("id", lit(0.5).alias("score"))
    if train_df.select("label").distinct().count() == 2:
        with Store(spark, output_dir).transaction() as store:
            model_path = store.new_model_folder("spam_model")
            train_spam_model(train_df).save(model_path)
        scores = score_spam(messages, PipelineModel.load(model_path))
    return scores.join(labels, "id", "left").select(
        "id", coalesce("split", lit("unlabelled")).alias("split"), "label", "score"
    )
