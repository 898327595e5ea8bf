"""Regression of the scaled complaint rate on demographic features (MLlib).

The feature table has one row per joined area. Fitting is MLlib's
distributed elastic-net linear regression (OWL-QN over ``treeAggregate``);
only the fitted parameters — nine coefficients and an intercept — come back
to the driver. The closed-form one-feature fit is a set of Spark aggregates
and serves as an independent check of the iterative fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicrate import presets
from civicrate.functions.numeric import flag_to_int, soft_threshold

FEATURES = presets.REGRESSION_FEATURES
LABEL = presets.REGRESSION_LABEL
FLAG = "IsMajorityWhite"


def _feature_col(name: str):
    if name == FLAG:
        return flag_to_int(name).cast("double")
    return F.col(name).try_cast("double")


def numeric_features(rates: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Features as doubles (the flag as 1/0) and the label; other columns kept."""
    return rates.withColumns({f"_x{i}": _feature_col(f) for i, f in enumerate(features)}).withColumn(
        "_y", F.col(label).try_cast("double"))


def feature_vectors(rates: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Neighborhood, Borough, the nine features as an array (NULLs kept) and the label."""
    x = numeric_features(rates, features, label)
    return x.select("Neighborhood", "Borough",
                    F.array(*[F.col(f"_x{i}") for i in range(len(features))]).alias("features"),
                    F.col("_y").alias("label"))


def complete_rows(rates: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Rows with no NULL feature or label, features as doubles."""
    x = numeric_features(rates, features, label)
    cond = F.col("_y").isNotNull()
    for i in range(len(features)):
        cond = cond & F.col(f"_x{i}").isNotNull()
    return x.filter(cond)


def elastic_net_pipeline(features: Sequence[str] = FEATURES, max_iter: int = presets.MAX_ITER,
                         reg_param: float = presets.REG_PARAM,
                         elastic_net_param: float = presets.ELASTIC_NET_PARAM,
                         tol: float = 1e-6) -> Pipeline:
    """Borough index, feature assembly and elastic-net regression, as one pipeline.

    The borough index is computed as in the original study but is not a
    feature.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol="Borough", outputCol="BoroughIndex", handleInvalid="keep"),
        VectorAssembler(inputCols=[f"_x{i}" for i in range(len(features))], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="_y", maxIter=max_iter, regParam=reg_param,
                         elasticNetParam=elastic_net_param, tol=tol),
    ])


def fit_elastic_net(rates: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                    **params) -> PipelineModel:
    """Fit the pipeline on the complete rows of the feature table."""
    return elastic_net_pipeline(features, **params).fit(complete_rows(rates, features, label))


def coefficient_table(model: PipelineModel, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature with its fitted coefficient (no intercept row)."""
    coefs = model.stages[-1].coefficients.toArray().tolist()
    spark = _active_session()
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame([(f, float(c)) for f, c in zip(features, coefs)], schema)


def _active_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def predictions(model: PipelineModel, rates: DataFrame, features: Sequence[str] = FEATURES,
                label: str = LABEL) -> DataFrame:
    """Predicted scaled rate and residual for every complete row."""
    scored = model.transform(complete_rows(rates, features, label))
    return scored.select("Neighborhood", "Borough", "NTA", F.col(label),
                         F.col("prediction"), (F.col("_y") - F.col("prediction")).alias("residual"))


def held_out_errors(rates: DataFrame, group: str, features: Sequence[str] = FEATURES, label: str = LABEL,
                    **params) -> DataFrame:
    """For each value of ``group``: the fit's error on its rows when fitted on all others.

    ``baseline_rmse`` is the error of guessing the others' mean label. Both are
    NULL when fewer than two rows are left to fit on or their label is constant.
    """
    rows = complete_rows(rates, features, label).where(F.col(group).isNotNull())
    found = []
    for value, in rows.select(group).distinct().orderBy(group).collect():
        others, own = rows.where(F.col(group) != value), rows.where(F.col(group) == value)
        n, mean, spread = others.agg(F.count("*"), F.avg("_y"), F.stddev_pop("_y")).first()
        size = own.count()
        errors = (None, None)
        if n > 1 and spread > 0:
            model = elastic_net_pipeline(features, **params).fit(others)
            errors = model.transform(own).agg(
                F.sqrt(F.avg((F.col("_y") - F.col("prediction")) ** 2)), F.sqrt(F.avg((F.col("_y") - mean) ** 2))).first()
        found.append((value, n, size, *errors))
    return rates.sparkSession.createDataFrame(
        found, f"{group} string, fit_areas bigint, test_areas bigint, rmse double, baseline_rmse double")


def correlations(rates: DataFrame, measures: Sequence[str], factors: Sequence[str]) -> DataFrame:
    """Pearson's coefficient of every measure with every factor, over the rows that have both.

    One aggregation finds all of them. NULL with fewer than two rows or a constant side.
    """
    pairs = [(m, f) for m in measures for f in factors]
    found = []
    for m, f in pairs:
        x, y = F.col(m).cast("double"), F.col(f).cast("double")
        both = x.isNotNull() & y.isNotNull()
        varied = (F.min(F.when(both, x)) < F.max(F.when(both, x))) & (F.min(F.when(both, y)) < F.max(F.when(both, y)))
        found.append(F.struct(F.lit(m).alias("rate"), F.lit(f).alias("factor"), F.count_if(both).alias("areas"),
                              F.when(varied, F.least(F.greatest(F.corr(x, y), F.lit(-1.0)), F.lit(1.0))).alias("correlation")))
    return rates.agg(F.array(*found).alias("all")).select(F.inline("all"))


def single_feature_fit(rates: DataFrame, feature: str = "White", label: str = LABEL,
                       reg_param: float = presets.REG_PARAM,
                       elastic_net_param: float = presets.ELASTIC_NET_PARAM) -> DataFrame:
    """Closed-form one-feature elastic net, from one pass of Spark aggregates.

    With population standard deviations s_x, s_y and c = cov(x, y) / s_x
    (the mean of standardized x times centered y), the coefficient is
    S(c, λα) / (1 + λ(1 − α) / s_y) / s_x, and 0 when s_x = 0.
    """
    x = _feature_col(feature)
    y = F.col(label).try_cast("double")
    data = rates.select(x.alias("x"), y.alias("y")).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = data.agg(
        F.count(F.lit(1)).alias("rows"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"), F.covar_pop("x", "y").alias("cxy"),
    )
    c = F.try_divide(F.col("cxy"), F.col("sx"))
    shrink = F.lit(1.0) + F.lit(reg_param * (1 - elastic_net_param)) / F.col("sy")
    coef = F.when(F.col("sx") == 0, F.lit(0.0)).otherwise(
        soft_threshold(c, reg_param * elastic_net_param) / shrink / F.col("sx"))
    return stats.select(
        F.lit(feature).alias("feature"), coef.alias("coefficient"),
        (F.col("my") - coef * F.col("mx")).alias("intercept"), "rows",
    )


def borough_index(rates: DataFrame) -> DataFrame:
    """Boroughs indexed by frequency (most frequent 0.0; ties in code-point order)."""
    present = rates.filter(F.col("Borough").isNotNull())
    indexer = StringIndexer(inputCol="Borough", outputCol="BoroughIndex", stringOrderType="frequencyDesc")
    per_borough = present.groupBy("Borough").agg(F.count(F.lit(1)).alias("rows"))
    return indexer.fit(present).transform(per_borough).select("Borough", "rows", "BoroughIndex")
