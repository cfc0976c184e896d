"""How likely an incident is to end in an arrest, learnt from earlier years."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import with_date_time_fields, with_incident_day
from blotter.sources.tables import CRIME_COLUMNS

log = logging.getLogger(__name__)

FIRST_YEAR, SCORED_YEAR = 2001, 2015
#: Columns that are only known once a case has been worked on.
KNOWN_LATER = ("arrest", "last_update")
#: Columns with a value of their own for nearly every incident, which say nothing about others.
UNIQUE = ("id", "case_number", "crime_date", "x_coordinate", "y_coordinate", "latitude", "longitude")
FEATURES = [c for c in CRIME_COLUMNS if c not in (*KNOWN_LATER, *UNIQUE, "year")] + ["month", "hour", "weekday", "type_at_location"]
#: Features are hashed to so many numbers, whatever the number of their values.
WIDTH = 1 << 16
#: Predictions keep this distance from 0 and 1.
MARGIN = 1e-6


def arrested() -> Column:
    return F.coalesce(F.col("arrest") == "TRUE", F.lit(False))


def with_features(crimes: DataFrame) -> DataFrame:
    """``id``, ``arrested`` and the features of every incident as text; null is a value of its own."""
    dated = with_incident_day(with_date_time_fields(crimes, "crime_date", month="month", hour_bucket="hour"), "crime_date", "day")
    made = dated.withColumns({"weekday": F.dayofweek("day"), "type_at_location": F.concat_ws("|", "primary_type", "location_desc")})
    return made.select("id", arrested().alias("arrested"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in FEATURES])


def fit_arrest_model(learnt: DataFrame) -> PipelineModel:
    """A logistic regression over hashed features of incidents, some of which ended in an arrest and some not."""
    rows = with_features(learnt).withColumn("label", F.col("arrested").cast("double"))
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=WIDTH)
    regression = LogisticRegression(regParam=1e-3, standardization=False, maxIter=15)
    return Pipeline(stages=[hasher, regression]).fit(rows)


def score_arrests(crimes: DataFrame, model: PipelineModel | None, share: float) -> DataFrame:
    """``(id, arrested, probability)`` of every incident; without a model each has the probability ``share``."""
    rows = with_features(crimes)
    chance = F.lit(share)
    if model is not None:
        rows, chance = model.transform(rows), vector_to_array("probability")[1]
    return rows.select("id", "arrested", F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), chance)).alias("probability"))


def log_loss(probability: Column) -> Column:
    return F.avg(-F.log(F.when(F.col("arrested"), probability).otherwise(1 - probability)))


def arrest_prediction(spark: SparkSession, crimes: DataFrame, out_dir: str, scored_year: int = SCORED_YEAR) -> DataFrame:
    """Learn from the years before ``scored_year``, save the model, and score that year's incidents.

    Writes ``model`` (a Spark ML pipeline, for :func:`score_arrests`; absent if the
    earlier years hold no arrest or nothing else), ``scores``, and ``quality``: the mean
    log loss on the scored year beside that of giving every incident the earlier share of arrests.
    """
    earlier = crimes.where(F.col("year").isin([str(y) for y in range(FIRST_YEAR, scored_year)]))
    count, arrests = earlier.agg(F.count(F.lit(1)), F.count_if(arrested())).first()
    share, model = (arrests + 1) / (count + 2), None
    if 0 < arrests < count:
        fit_arrest_model(earlier).write().save(f"{out_dir}/model")
        model = PipelineModel.load(f"{out_dir}/model")
    score_arrests(crimes.where(F.col("year") == str(scored_year)), model, share).write.parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    quality = scores.agg(F.count(F.lit(1)).alias("incidents"), log_loss(F.col("probability")).alias("log_loss"), log_loss(F.lit(share)).alias("share_log_loss"))
    quality.coalesce(1).write.json(f"{out_dir}/quality")
    log.info("arrest model in %s: %s", out_dir, spark.read.schema(quality.schema).json(f"{out_dir}/quality").first().asDict())
    return scores
