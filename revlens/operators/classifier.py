"""Sentiment from review text, learned from the ratings.

Reviews rated 4 or more are positive examples and reviews rated 2 or less
negative ones; rating 3 is left out of training. Text is tokenized with the
same JVM expressions as the word reports, hashed into a fixed-size sparse
vector (no vocabulary to collect), weighted by IDF and fed to a logistic
regression, all with Spark ML so fitting and scoring run on the executors.
A deterministic hash of each review decides whether it is held out, so
accuracy is measured on reviews the model never saw.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.prepare import rated_reviews
from revlens.functions import token_array
from revlens.operators.text import NEGATIVE_MAX_RATING, POSITIVE_MIN_RATING
from revlens.session import fresh_dir

KEY_COLUMNS = ["asin", "reviewerID", "unixReviewTime", "overall"]


@dataclass(frozen=True)
class SentimentSettings:
    num_features: int = 1 << 18
    min_doc_freq: int = 2
    max_iter: int = 30
    reg_param: float = 0.01
    held_out_percent: int = 20
    min_token_length: int = 2


def labelled_documents(reviews: DataFrame, settings: SentimentSettings = SentimentSettings()) -> DataFrame:
    """Rated reviews with text, their tokens, label (1 positive, 0 negative,
    NULL for rating 3) and whether they are held out of training."""
    docs = rated_reviews(reviews).where(F.col("reviewText").isNotNull())
    toks = F.filter(token_array("reviewText"), lambda w: F.length(w) >= settings.min_token_length)
    label = (
        F.when(F.col("overall") >= POSITIVE_MIN_RATING, 1.0)
        .when(F.col("overall") <= NEGATIVE_MAX_RATING, 0.0)
        .otherwise(F.lit(None).cast("double"))
    )
    bucket = F.pmod(F.xxhash64(*KEY_COLUMNS, "reviewText"), F.lit(100))
    return docs.select(
        *KEY_COLUMNS,
        toks.alias("tokens"),
        label.alias("label"),
        (bucket < settings.held_out_percent).alias("held_out"),
    )


def fit_sentiment(docs: DataFrame, settings: SentimentSettings = SentimentSettings()) -> PipelineModel:
    """Fits hashing TF, IDF and logistic regression on the labelled,
    not-held-out documents.

    The model is saved to the shared folder and loaded again, which leaves its
    training summary, and the frames that holds, behind."""
    train = docs.where(F.col("label").isNotNull() & ~F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=settings.num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=settings.min_doc_freq),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                maxIter=settings.max_iter,
                regParam=settings.reg_param,
            ),
        ]
    )
    path = fresh_dir(docs.sparkSession, "sentiment-model")
    pipeline.fit(train).save(path)
    return PipelineModel.load(path)


def score_reviews(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Every document with its positive probability and predicted class."""
    scored = model.transform(docs)
    return scored.select(
        *KEY_COLUMNS,
        F.when(F.col("label") == 1.0, "positive").when(F.col("label") == 0.0, "negative").alias("sentiment"),
        vector_to_array("probability")[1].alias("positive_probability"),
        F.when(F.col("prediction") == 1.0, "positive").otherwise("negative").alias("predicted_sentiment"),
        "held_out",
    )


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Share of held-out labelled reviews whose predicted class is right."""
    test = scored.where(F.col("held_out") & F.col("sentiment").isNotNull())
    return test.agg(
        F.count(F.lit(1)).alias("held_out_reviews"),
        F.avg((F.col("sentiment") == F.col("predicted_sentiment")).cast("double")).alias("accuracy"),
    )


def model_quality(scored: DataFrame) -> DataFrame:
    """Held-out accuracy and per-class precision and recall of a scored set."""
    test = scored.where(F.col("held_out") & F.col("sentiment").isNotNull())
    actual, predicted = F.col("sentiment"), F.col("predicted_sentiment")

    def share(num, den):
        return F.try_divide(F.count_if(num).cast("double"), F.count_if(den).cast("double"))

    cols = [
        F.count(F.lit(1)).alias("held_out_reviews"),
        F.avg((actual == predicted).cast("double")).alias("accuracy"),
    ]
    for label in ("positive", "negative"):
        hit = (actual == label) & (predicted == label)
        cols.append(share(hit, predicted == label).alias(f"{label}_precision"))
        cols.append(share(hit, actual == label).alias(f"{label}_recall"))
    return test.agg(*cols)


def sentiment_classifier(reviews: DataFrame, settings: SentimentSettings = SentimentSettings()) -> DataFrame:
    """Fits the model on the reviews and scores every review that has text."""
    docs = labelled_documents(reviews, settings)
    return score_reviews(fit_sentiment(docs, settings), docs)
