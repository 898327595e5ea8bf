"""Where and when complaints crowd together, each job taking (spark, data_dir).

All but the first work on the latest exported version of each complaint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrate import presets
from civicrate.operators import cleaning, histories, places, resampling, similar_names
from civicrate.operators.census import keep_populated
from civicrate.operators.modeling import complete_rows
from civicrate.plans import study_jobs
from civicrate.plans.complaint_jobs import current_complaints, dated_complaints, normalized
from civicrate.plans.file_jobs import releases
from civicrate.plans.workspace import publish_new
from civicrate.sources.tables import read_census

CURRENT_RELEASE = 2021


def complaints_by_valid_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly complaints per resident, with the population from the census release in force at the time."""
    columns = ("release_year", "GeogName", "Pop_2E")
    current = keep_populated(read_census(spark, data_dir)).withColumn("release_year", F.lit(CURRENT_RELEASE))
    known = keep_populated(releases(spark, data_dir)).select(*columns).unionByName(current.select(*columns))
    received = cleaning.with_receipt_time(normalized(spark, data_dir)).where("received_at is not null")
    return histories.rates_by_release(received, publish_new(spark, known, "census_releases"))


def complaint_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where complaints crowd together within 200 metres, whatever area they belong to."""
    placed = current_complaints(spark, data_dir, ("latitude", "longitude")).select(
        "id", places.degrees("latitude", 90.0).alias("latitude"), places.degrees("longitude", 180.0).alias("longitude"))
    return places.hot_spots(placed)


def complaint_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's complaints, grouped into episodes that more than 30 quiet days separate."""
    return histories.episodes(dated_complaints(spark, data_dir).where("BIN is not null"))


def complaint_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which an area draws far more complaints than in the 52 weeks before."""
    weekly = dated_complaints(spark, data_dir).where("NTA is not null").select("NTA", "received")
    return histories.surges(publish_new(spark, weekly, "dated_complaints"))


def suggested_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar census name for each complaint area name that the name join loses."""
    lost = study_jobs.unmatched_area_names(spark, data_dir)
    lost = publish_new(spark, lost, "unmatched_area_names").where("side = 'complaints'")
    names = study_jobs.race_profile_frame(spark, data_dir).select(
        study_jobs.rates.census_name_key("Neighborhood").alias("known_name")).where("known_name is not null")
    return similar_names.nearest_names(lost, names).join(lost, "name").select(
        "name", F.col("known_name").alias("census_name"), "distance", "total_complaints")


def regression_intervals(spark: SparkSession, data_dir: str, samples: int = resampling.SAMPLES) -> DataFrame:
    """The converged regression coefficients with the bounds within which 95% of refits on resampled areas fall."""
    by_area = study_jobs.area_rates(spark, data_dir)
    model = study_jobs.modeling.fit_elastic_net(by_area, **study_jobs.CONVERGED)
    inputs = [f"_x{i}" for i in range(len(presets.REGRESSION_FEATURES))]
    bounds = resampling.coefficient_bounds(complete_rows(by_area), inputs, "_y", presets.REGRESSION_FEATURES, samples)
    return study_jobs.modeling.coefficient_table(model).join(bounds, "feature", "left")
