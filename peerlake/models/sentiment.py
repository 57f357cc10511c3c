"""Score review sentiment using a trained model, existing labels or a custom Python function."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.reviews import LABELS, NEGATIVE, NEUTRAL, review_terms
from peerlake.schemas import TEXT
from peerlake.sources.files import Location, staging_folder

# Feature hashing keeps the model size fixed regardless of vocabulary size. Smoothing applies to
# every bucket, so it must stay small relative to the term counts of a modest training set.
TERM_BUCKETS = 2**16
SMOOTHING = 0.01


def has_text() -> Column:
    """Return whether review is neither null nor empty."""
    return F.coalesce(F.col("review") != "", F.lit(False))


@dataclass(frozen=True)
class SentimentModel:
    """Naive Bayes classifier over review terms.

    Fitting is a single counting pass, so the model does not depend on how the input is
    partitioned. A model trained without labeled text always predicts NEUTRAL.
    """

    labels: list[str]
    classifier: NaiveBayesModel | None

    @classmethod
    def train(cls, reviews: DataFrame) -> Self:
        """Train on rows that have review text and a sentiment of exactly POS, NEG or NEUTRAL."""
        train_df = reviews.where(has_text() & F.col("sentiment").isin(*LABELS))
        labels = sorted(
            label for (label,) in train_df.select("sentiment").distinct().collect()
        )
        if not labels:
            return cls([], None)
        label_index = F.array_position(F.lit(labels), F.col("sentiment")) - 1
        estimator = NaiveBayes(
            smoothing=SMOOTHING,
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_prediction",
            probabilityCol="_probability",
            rawPredictionCol="",
        )
        return cls(
            labels,
            estimator.fit(_with_features(train_df).withColumn("_label", label_index)),
        )

    def save(self, folder: Location) -> None:
        """Save the model to a new folder atomically."""
        with staging_folder(folder.sibling("_staging")) as staging:
            (staging / "model/labels.json").create_text(json.dumps(self.labels))
            if self.classifier:
                self.classifier.save((staging / "model/classifier").uri)
            staging.release("model", folder)

    @classmethod
    def load(cls, folder: Location) -> Self:
        """Load a saved model."""
        labels = json.loads((folder / "labels.json").read_text())
        return cls(
            labels,
            NaiveBayesModel.load((folder / "classifier").uri) if labels else None,
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add predicted_sentiment and neg_score (NEG probability). Both are null without text."""
        scored_df = reviews
        label = F.lit(NEUTRAL)
        neg_probability = F.lit(0.0)
        if self.classifier:
            scored_df = self.classifier.transform(_with_features(reviews))
            label = F.get(F.lit(self.labels), F.col("_prediction").cast("int"))
        if NEGATIVE in self.labels:
            neg_probability = vector_to_array(F.col("_probability"))[
                self.labels.index(NEGATIVE)
            ]
        return scored_df.select(
            *reviews.columns,
            F.when(has_text(), label).alias("predicted_sentiment"),
            F.when(has_text(), neg_probability).alias("neg_score"),
        )


def load_or_train_model(
    spark: SparkSession, folder: object, reviews: DataFrame
) -> SentimentModel:
    """Load the model from `folder`. If missing, train on `reviews` and save it for later runs."""
    location = Location(spark, folder)
    if not location.exists():
        SentimentModel.train(reviews).save(location)
    return SentimentModel.load(location)


def fill_sentiments(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Impute null sentiments with model predictions, preserving existing labels.

    Adds the audit columns stored_sentiment, predicted_sentiment and filled.
    """
    stored = F.col("sentiment")
    predicted = F.col("predicted_sentiment")
    columns = {
        "stored_sentiment": stored,
        "filled": stored.isNull() & predicted.isNotNull(),
        "sentiment": F.coalesce(stored, predicted),
    }
    return model.score(reviews).withColumns(columns).drop("neg_score")


def evaluate(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute accuracy and per-label precision and recall over the labeled rows."""
    actual = F.col("sentiment")
    predicted = F.col("predicted_sentiment")

    def accuracy_where(condition: Column) -> Column:
        return F.try_divide(
            F.count_if(condition & (actual == predicted)), F.count_if(condition)
        )

    metrics = [accuracy_where(F.lit(True)).alias("accuracy")]
    for label in LABELS:
        metrics.append(accuracy_where(predicted == label).alias(f"precision_{label}"))
        metrics.append(accuracy_where(actual == label).alias(f"recall_{label}"))
    return scored_df.where(actual.isin(*LABELS)).agg(*metrics).first().asDict()


def label_scorer(reviews: DataFrame) -> DataFrame:
    """Use each review's existing label as the prediction, defaulting to NEUTRAL."""
    return reviews.withColumn(
        "predicted_sentiment", F.coalesce("sentiment", F.lit(NEUTRAL))
    )


def make_scorer(predict: Callable[[str], str]) -> Callable[[DataFrame], DataFrame]:
    """Build a scorer from a text-to-label function, such as a call to a model service.

    If the function raises, that row gets a null prediction and the other rows are still scored.
    """

    def predict_or_none(text: str) -> str | None:
        try:
            return predict(text)
        except Exception:
            return None

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(predict_or_none, texts.to_pylist())), pa.string())

    predict_udf = F.arrow_udf(predict_batch, TEXT).asNondeterministic()
    return lambda reviews: reviews.withColumn(
        "predicted_sentiment", predict_udf("review")
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    terms_df = reviews.withColumn(
        "_terms", review_terms(F.coalesce("review", F.lit("")))
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=TERM_BUCKETS
    )
    return hashing_tf.transform(terms_df)
