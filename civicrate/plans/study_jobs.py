"""Census, rate and regression jobs of the study, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrate import presets
from civicrate.operators import census, cleaning, counts, modeling, rates
from civicrate.plans.complaint_jobs import ingested, normalized
from civicrate.plans.workspace import new_folder, publish, publish_new
from civicrate.sources import csv
from civicrate.sources.tables import read_census, read_complaints

# Converged fit: enough iterations and a tight tolerance for OWL-QN to reach the optimum.
CONVERGED = {"max_iter": 1000, "tol": 1e-12}


def race_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populated areas with readable race count names."""
    return publish_new(spark, census.race_table(read_census(spark, data_dir)), "race_table")


def age_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populated areas with the age total and 18 readably named bins, published."""
    return publish_new(spark, census.age_table(read_census(spark, data_dir)), "age_table")


def race_profile_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.race_profile(census.race_table(read_census(spark, data_dir)))


def race_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race shares, largest group and White flag per populated area."""
    return publish_new(spark, race_profile_frame(spark, data_dir), "race_profile")


def age_profile_frame(spark: SparkSession, data_dir: str, shifted: bool = False) -> DataFrame:
    return census.age_profile(census.age_table(read_census(spark, data_dir)), shifted=shifted)


def age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned mean and median age per populated area."""
    return publish_new(spark, age_profile_frame(spark, data_dir), "age_profile")


def age_profile_shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original shifted-weight mean age with the correct median."""
    return age_profile_frame(spark, data_dir, shifted=True)


def age_bins_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per area and age bin."""
    return census.unfold_bins(census.age_table(read_census(spark, data_dir)))


def median_age_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned median age from the long bin table, pooling repeated areas."""
    return census.median_from_long(census.unfold_bins(census.age_table(read_census(spark, data_dir))))


def age_profile_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median age of each borough from pooled bins."""
    return census.age_profile_pooled(census.age_table(read_census(spark, data_dir)), "Borough")


def census_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows whose numbers the profiles cannot use as they stand."""
    return census.quality_issues(read_census(spark, data_dir))


def staged(spark: SparkSession, name: str):
    """A stage function that writes a (small) table to a new folder and reads it back."""
    return lambda df: publish_new(spark, df, name)


def area_rates_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.area_rates(race_profile_frame(spark, data_dir),
                            counts.complaints_by_area(normalized(spark, data_dir)),
                            stage=staged(spark, "area_join"))


def area_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race profiles joined to per-area counts with per-capita and scaled rates."""
    return publish_new(spark, area_rates_frame(spark, data_dir), "area_rates")


def study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export and census sheet to the joined feature table, publishing each stage."""
    ing = publish_new(spark, cleaning.ingest_complaints(read_complaints(spark, data_dir)), "ingested_complaints")
    by_area = publish_new(spark, counts.complaints_by_area(cleaning.normalize_complaints(ing)), "complaints_by_area")
    profile = publish_new(spark, race_profile_frame(spark, data_dir), "race_profile")
    joined = publish_new(spark, rates.area_rates(profile, by_area, stage=staged(spark, "area_join")), "area_rates")
    return joined.select("Neighborhood", "Borough", "TotalPopulation", "MajorityRace", "IsMajorityWhite",
                         "total_complaints", presets.RATE_COLUMNS[0], presets.REGRESSION_LABEL)


def top_areas_by_type_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten joined areas with the highest rate, for the total and each indoor type."""
    return rates.top_by_rates(area_rates_frame(spark, data_dir))


def rates_by_majority_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint rates compared across areas grouped by their largest population group."""
    return rates.rates_by_group(area_rates_frame(spark, data_dir))


def borough_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per resident for each borough over the joined areas."""
    return rates.borough_rates(area_rates_frame(spark, data_dir))


def area_rates_with_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each joined area's rates next to its mean and median age."""
    return rates.rates_with_age(area_rates_frame(spark, data_dir), age_profile_frame(spark, data_dir))


# Each area's rate over its borough's, and its rank among the borough's areas with a rate.
AREAS_VS_BOROUGH_SQL = """
SELECT a.Neighborhood, a.Borough, a.complaints_per_capita,
       b.complaints_per_capita AS borough_complaints_per_capita,
       try_divide(a.complaints_per_capita, b.complaints_per_capita) AS ratio,
       IF(a.complaints_per_capita IS NULL, NULL, CAST(
           rank() OVER (PARTITION BY a.Borough ORDER BY a.complaints_per_capita DESC NULLS LAST) AS BIGINT)
       ) AS rank_in_borough
FROM {area_rates} a LEFT JOIN {borough_rates} b ON a.Borough = b.Borough
"""


def areas_vs_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which areas draw more complaints per resident than their borough as a whole, ranked within it."""
    by_area = area_rates(spark, data_dir)
    by_borough = publish_new(spark, rates.borough_rates(by_area), "borough_rates")
    return spark.sql(AREAS_VS_BOROUGH_SQL, area_rates=by_area, borough_rates=by_borough)


def rate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each complaint rate goes with every population group's share and with age, across areas."""
    by_area = area_rates(spark, data_dir)
    ages = rates.rates_with_age(by_area, age_profile_frame(spark, data_dir))
    with_age = by_area.join(ages.select("Neighborhood", "Borough", "MeanAge", "MedianAge").distinct(),
                            ["Neighborhood", "Borough"], "left")
    return modeling.correlations(with_age, presets.RATE_COLUMNS, [*presets.RACE_GROUPS, "MeanAge", "MedianAge"])


def unmatched_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area names the name join loses on either side."""
    return rates.unmatched_names(counts.complaints_by_area(normalized(spark, data_dir)),
                                 race_profile_frame(spark, data_dir))


def area_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk from complaint area spellings to census areas."""
    return rates.name_crosswalk(ingested(spark, data_dir), read_census(spark, data_dir))


def complaints_by_borough_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints whose written borough differs from their joined census area's borough."""
    return rates.borough_mismatches(normalized(spark, data_dir), read_census(spark, data_dir))


def borough_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough frequency index of the joined feature table."""
    return modeling.borough_index(area_rates_frame(spark, data_dir))


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine regression features and the label per joined area."""
    return modeling.feature_vectors(area_rates_frame(spark, data_dir))


def rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients with the original ten-iteration limit."""
    features = area_rates_frame(spark, data_dir)
    model = modeling.fit_elastic_net(features)
    return modeling.coefficient_table(model)


def rate_regression_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients fitted to convergence, published as a table."""
    features = area_rates_frame(spark, data_dir)
    model = modeling.fit_elastic_net(features, **CONVERGED)
    return publish_new(spark, modeling.coefficient_table(model), "coefficients")


def rate_regression_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The converged coefficients, fitted from the rate table as one CSV file read back with inferred types."""
    path = new_folder(spark, "area_rates_csv")
    csv.write_single_csv(area_rates_frame(spark, data_dir), path)
    model = modeling.fit_elastic_net(csv.read_csv_inferred(spark, path), **CONVERGED)
    return publish_new(spark, modeling.coefficient_table(model), "coefficients")


def regression_held_out_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the regression in each borough when fitted on the others, next to guessing their mean."""
    return modeling.held_out_errors(area_rates(spark, data_dir), "Borough", **CONVERGED)


def rate_regression_single(spark: SparkSession, data_dir: str, feature: str = "White") -> DataFrame:
    """Closed-form one-feature elastic-net fit, an independent check of the iterative fit."""
    return modeling.single_feature_fit(area_rates_frame(spark, data_dir), feature)


def rate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted scaled rate and residual of every complete joined area."""
    features = area_rates_frame(spark, data_dir)
    model = modeling.fit_elastic_net(features, **CONVERGED)
    return modeling.predictions(model, features)


def full_study(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               mode: str = "errorifexists") -> DataFrame:
    """Raw complaints and census sheet to the nine coefficients, writing every stage.

    Stages are written under ``out_dir`` (a new folder under the checkpoint
    folder by default): ingested, normalized, counts, race profile, age
    profile, joined features and coefficients. ``mode`` applies to each write.
    """
    root = out_dir or new_folder(spark, "full_study")
    ing = publish(cleaning.ingest_complaints(read_complaints(spark, data_dir)), f"{root}/ingested", mode)
    norm = publish(cleaning.normalize_complaints(ing), f"{root}/normalized", mode)
    by_area = publish(counts.complaints_by_area(norm), f"{root}/complaints_by_area", mode)
    cen = read_census(spark, data_dir)
    profile = publish(census.race_profile(census.race_table(cen)), f"{root}/race_profile", mode)
    publish(census.age_profile(census.age_table(cen)), f"{root}/age_profile", mode)
    joined = publish(rates.area_rates(profile, by_area, stage=staged(spark, "area_join")), f"{root}/area_rates", mode)
    model = modeling.fit_elastic_net(joined)
    return publish(modeling.coefficient_table(model), f"{root}/coefficients", mode)
