"""Learning from app reviews: how their text tells the stars.

The model is a pipeline of Spark's machine-learning library: hashed words and the number of readers who
found a review helpful go into a multinomial logistic regression over the stars. An L1
penalty leaves only words that tell something. Of the predicted distribution the median counts, since it
has the least expected absolute error.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.session import new_location
from multimodel.sources.sinks import write_table
from multimodel.sources.tables import read_table

#: Reviews posted before this moment are learned from, the others are predicted.
LEARN_BEFORE = "2021-03-01 00:00:00"
#: Words are hashed to this many features.
FEATURES = 1 << 14


def _inputs(reviews: DataFrame) -> DataFrame:
    """What the model may see of a review; a missing text is empty."""
    return reviews.withColumns({"text": F.coalesce("body", F.lit("")),
                                "helpful": F.log1p(F.greatest(F.coalesce("helpful_count", F.lit(0)), F.lit(0)))})


def fit_stars(rated: DataFrame) -> PipelineModel:
    """Learn to tell ``rating`` (whole stars from 1) from ``body`` and ``helpful_count``."""
    stages = [Tokenizer(inputCol="text", outputCol="words"),
              HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="hashed"),
              VectorAssembler(inputCols=["hashed", "helpful"], outputCol="features"),
              LogisticRegression(family="multinomial", regParam=0.003, elasticNetParam=1.0, maxIter=50)]
    return Pipeline(stages=stages).fit(_inputs(rated).withColumn("label", F.col("rating") - 1.0))


def predict_stars(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``reviews`` with the predicted stars in ``predicted``."""
    chances = vector_to_array("probability")
    below, stars = F.lit(0.0), F.lit(1.0)
    for k in range(model.stages[-1].numClasses - 1):
        below = below + chances[k]
        stars = stars + (below < 0.5).cast("double")
    return model.transform(_inputs(reviews)).select(*reviews.columns, stars.alias("predicted"))


def review_rating_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the stars of later and of unrated reviews.

    Stores the model, the predictions, and in ``report`` the mean absolute difference from the given stars
    next to that of always predicting the learned reviews' median. Without any review to learn from,
    three stars are predicted. Repeated reviews count once.
    """
    out = out_dir.rstrip("/") if out_dir else new_location(spark, "review_rating_model")
    reviews = read_table(spark, data_dir, "reviews").select("id", "body", "helpful_count", "rating", "posted_at").distinct()
    learned = F.col("rating").isNotNull() & (F.col("posted_at") < F.lit(LEARN_BEFORE).cast("timestamp_ntz"))
    rated, others = reviews.where(learned), reviews.where(~learned)
    median = rated.agg(F.percentile("rating", 0.5)).first()[0]
    if median is None:
        found = others.withColumn("predicted", F.lit(3.0))
    else:
        model = fit_stars(rated)
        model.write().save(f"{out}/model")
        found = predict_stars(model, others)
    predictions = write_table(found.select("id", "rating", "predicted"), f"{out}/predictions")
    write_table(predictions.agg(F.avg(F.abs(F.col("predicted") - F.col("rating"))).alias("mean_difference"),
                                F.avg(F.abs(F.lit(median) - F.col("rating"))).alias("mean_difference_of_median")),
                f"{out}/report")
    return predictions
