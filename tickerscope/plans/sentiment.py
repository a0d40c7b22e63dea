"""Sentiment estimates for articles the provider left unscored.

A bag-of-words regression learned on the scored articles: normalized title
and body words are hashed into a sparse vector, weighted by IDF, and a
ridge-regularized linear regression (distributed L-BFGS) predicts the
provider's score, clipped to [-1, 1].  Training and scoring are Spark ML
stages, so both scale with the corpus.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.functions.text import normalize_name

NUM_FEATURES = 1 << 18


def _with_words(articles: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("body", F.lit("")))
    return articles.withColumn("words", F.split(normalize_name(text), " "))


def sentiment_model(reg_param: float = 1.0, max_iter: int = 50) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LinearRegression(featuresCol="features", labelCol="sentiment", predictionCol="raw",
                         regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter),
    ])


def distinct_articles(articles: DataFrame) -> DataFrame:
    return articles.select("article_id", "title", "body", "lang", "sentiment") \
        .dropDuplicates(["article_id"])


def fit_sentiment(scored: DataFrame, **params) -> PipelineModel:
    """Fit on articles with a non-NULL sentiment."""
    return sentiment_model(**params).fit(_with_words(scored.where(F.col("sentiment").isNotNull())))


def predict_sentiment(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """Adds ``sentiment_estimate`` in [-1, 1]."""
    out = model.transform(_with_words(articles))
    est = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("raw")))
    return out.withColumn("sentiment_estimate", est).drop("words", "tf", "features", "raw")


def sentiment_for_unscored_articles(articles: DataFrame) -> DataFrame:
    """(article_id, lang, sentiment_estimate) for every distinct unscored article."""
    base = distinct_articles(articles)
    model = fit_sentiment(base)
    unscored = base.where(F.col("sentiment").isNull())
    return predict_sentiment(model, unscored).select("article_id", "lang", "sentiment_estimate")
