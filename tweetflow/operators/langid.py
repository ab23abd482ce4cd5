"""Language identification from tweet text, trained with Spark ML.

Features are hashed counts of words and of character trigrams of each word (padded
with spaces, so word starts and ends count); mentions, links, hashtags and digits are
removed first because they carry no language.  A multinomial naive Bayes model is
trained on tweets whose given language tag is one of the exported codes.  Training is
one pass of sums per class over the features, and prediction is a map over the rows,
so both scale with the data; the model itself is a fixed-size table (classes x hashed
features).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


def text_features(text: Column) -> Column:
    """Words and padded character trigrams of a tweet text, as an array of strings."""
    cleaned = F.regexp_replace(F.lower(text), r"https?://\S+|[@#]\S+|[0-9]+", " ")
    words = F.filter(F.split(cleaned, r"[^\p{L}]+"), lambda w: F.length(w) > 0)
    trigrams = F.flatten(
        F.transform(
            words,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.length(w)),
                lambda i: F.substring(F.concat(F.lit(" "), w, F.lit(" ")), i, 3),
            ),
        )
    )
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)), trigrams)


def build_pipeline() -> Pipeline:
    """Label indexing, hashed features and naive Bayes, as one Spark ML pipeline."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="language", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="features_raw", outputCol="features", numFeatures=NUM_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
        ]
    )


def labelled_originals(extended: DataFrame, lang_codes: DataFrame) -> DataFrame:
    """Original tweets whose language is an exported code, with a held-out flag.

    Rows whose timestamp_ms is divisible by 10 are held out and never trained on.
    """
    codes = lang_codes.where(F.col("exported")).select(F.col("code").alias("language"))
    rows = extended.where(~F.col("is_retweet")).join(F.broadcast(codes), "language", "left_semi")
    return rows.select(
        "tweet_id",
        "language",
        "text",
        (F.col("timestamp_ms") % 10 == 0).alias("held_out"),
    )


def train_and_predict(extended: DataFrame, lang_codes: DataFrame, model_path: str) -> DataFrame:
    """Train on the non-held-out labelled originals, save the model to ``model_path``,
    and return (tweet_id, language, predicted) for every held-out row."""
    # Training and prediction both read the labelled rows; parse them once.
    # The texts are kept, not the many times larger features.
    rows = labelled_originals(extended, lang_codes).checkpoint()
    rows = rows.withColumn("features_raw", text_features(F.col("text"))).drop("text")
    model = build_pipeline().fit(rows.where(~F.col("held_out")))
    model.write().save(model_path)
    return predict(PipelineModel.load(model_path), rows.where(F.col("held_out")))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(tweet_id, language, predicted) from a fitted pipeline."""
    indexer = model.stages[0]
    scored = model.transform(rows)
    to_code = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_code.transform(scored).select("tweet_id", "language", "predicted")


__all__ = ["build_pipeline", "labelled_originals", "train_and_predict", "predict", "text_features"]
