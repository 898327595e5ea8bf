"""The elastic-net fits against an independent NumPy solution of the same objective."""

from __future__ import annotations

import numpy as np
import pytest

from civicrate import presets
from civicrate.operators import modeling
from civicrate.plans.study_jobs import CONVERGED, area_rates_frame

LAM, ALPHA = presets.REG_PARAM, presets.ELASTIC_NET_PARAM


def numpy_elastic_net(x: np.ndarray, y: np.ndarray, sweeps: int = 20000) -> np.ndarray:
    """Coordinate descent on (1/2n)|y - ȳ - Zb|² + λα|b|₁ + λ(1-α)/(2 s_y)|b|², coef = b / s."""
    mean, sd = x.mean(axis=0), x.std(axis=0)
    keep = sd > 0
    z = np.zeros_like(x)
    z[:, keep] = (x[:, keep] - mean[keep]) / sd[keep]
    yc = y - y.mean()
    sy = y.std()
    n = len(y)
    b = np.zeros(x.shape[1])
    ridge = LAM * (1 - ALPHA) / sy
    for _ in range(sweeps):
        old = b.copy()
        for j in np.flatnonzero(keep):
            r = yc - z @ b + z[:, j] * b[j]
            c = z[:, j] @ r / n
            b[j] = np.sign(c) * max(abs(c) - LAM * ALPHA, 0.0) / (1.0 + ridge)
        if np.max(np.abs(b - old)) < 1e-14:
            break
    coef = np.zeros_like(b)
    coef[keep] = b[keep] / sd[keep]
    return coef


@pytest.fixture(scope="module")
def features(spark, data_root):
    return area_rates_frame(spark, str(data_root / "sf0.01")).cache()


def _matrix(rows):
    x = np.array([[float(r[f"_x{i}"]) for i in range(len(presets.REGRESSION_FEATURES))] for r in rows])
    y = np.array([float(r["_y"]) for r in rows])
    return x, y


def test_converged_fit_matches_numpy(features):
    model = modeling.fit_elastic_net(features, **CONVERGED)
    got = {r["feature"]: r["coefficient"] for r in modeling.coefficient_table(model).collect()}
    x, y = _matrix(modeling.complete_rows(features).collect())
    want = numpy_elastic_net(x, y)
    for name, w in zip(presets.REGRESSION_FEATURES, want):
        assert got[name] == pytest.approx(w, rel=1e-4, abs=1e-9), name


def test_ten_iteration_fit_reports_nine_coefficients(features):
    table = modeling.coefficient_table(modeling.fit_elastic_net(features)).collect()
    assert [r["feature"] for r in table] == list(presets.REGRESSION_FEATURES)


def test_predictions_have_zero_mean_residual(features):
    model = modeling.fit_elastic_net(features, **CONVERGED)
    res = [r["residual"] for r in modeling.predictions(model, features).collect()]
    assert len(res) == modeling.complete_rows(features).count()
    assert abs(np.mean(res)) < 1e-9


def test_single_feature_closed_form(features):
    row = modeling.single_feature_fit(features, "White").first()
    data = [(r["White"], r[presets.REGRESSION_LABEL]) for r in features.collect()
            if r["White"] is not None and r[presets.REGRESSION_LABEL] is not None]
    x = np.array([d[0] for d in data])
    y = np.array([d[1] for d in data])
    want = numpy_elastic_net(x[:, None], y)[0]
    assert row["rows"] == len(data)
    assert row["coefficient"] == pytest.approx(want, rel=1e-9, abs=1e-12)
    assert row["intercept"] == pytest.approx(y.mean() - want * x.mean(), rel=1e-9)
    mllib = modeling.fit_elastic_net(features, features=["White"], **CONVERGED).stages[-1]
    assert mllib.coefficients[0] == pytest.approx(want, rel=1e-6)


def test_constant_feature_gets_zero(spark):
    df = spark.createDataFrame([(1.0, float(i), float(i) * 2 + 1) for i in range(10)], "c double, v double, y double")
    row = modeling.single_feature_fit(df, "c", label="y").first()
    assert row["coefficient"] == 0.0


def test_borough_index_orders_by_frequency_then_name(spark):
    df = spark.createDataFrame([(b,) for b in ["z", "z", "b", "a", "c", None]], "Borough string")
    got = {r["Borough"]: (r["rows"], r["BoroughIndex"]) for r in modeling.borough_index(df).collect()}
    assert got == {"z": (2, 0.0), "a": (1, 1.0), "b": (1, 2.0), "c": (1, 3.0)}


def test_flag_features(spark):
    df = spark.createDataFrame(
        [("A", "X", *[1.0] * 8, True, 0.5), ("B", "X", *[None] * 8, None, 0.1)],
        "Neighborhood string, Borough string, TotalPopulation double, Hispanic double, White double, "
        "Black double, NativeAmerican double, PacificIslander double, Other double, Asian double, "
        "IsMajorityWhite boolean, complaints_per_capita_scaled double")
    rows = {r["Neighborhood"]: r for r in modeling.feature_vectors(df).collect()}
    assert rows["A"]["features"][-1] == 1.0 and rows["B"]["features"][-1] == 0.0
    assert rows["B"]["features"][0] is None
