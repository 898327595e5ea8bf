"""How certain the regression's coefficients are, by fitting it on rows drawn anew.

Each sample draws as many rows as there are, with replacement. A draw is a hash of
the sample's and the draw's number that picks a row by its place in the order of its
values, so the same rows give the same samples however they are stored. One aggregation adds up
the products of the columns for all samples. These sums say all that a fit needs, so
the samples are fitted side by side, without their rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicrate import presets

SAMPLES = 2_000
TOLERANCE = 1e-10
MOST_SWEEPS = 20_000


def sampled_products(rows: DataFrame, columns: Sequence[str], samples: int) -> DataFrame:
    """``sample`` and ``products``: the sums of 1 and all columns, each times each, over the sample's rows."""
    order = Window.orderBy(*columns)
    placed = rows.select(*columns).withColumn("place", F.row_number().over(order) - 1)
    n = rows.count()
    draw = F.pmod(F.xxhash64("sample", "draw"), F.lit(max(n, 1))).cast("int")
    drawn = rows.sparkSession.range(samples * n).select(
        F.expr(f"id div {max(n, 1)}").alias("sample"), (F.col("id") % max(n, 1)).alias("draw")) \
        .select("sample", draw.alias("place")).groupBy("sample", "place").agg(F.count("*").alias("times"))
    values = [F.lit(1.0), *map(F.col, columns)]
    sums = [F.sum(F.col("times") * a * b) for i, a in enumerate(values) for b in values[i:]]
    return drawn.join(placed, "place").groupBy("sample").agg(F.array(*sums).alias("products"))


def fit_from_products(products: np.ndarray, reg_param: float, elastic_net_param: float) -> np.ndarray:
    """Elastic-net coefficients of each sample; the last column is the label. Not a number where it is constant."""
    size = int((np.sqrt(8 * products.shape[1] + 1) - 1) / 2)
    table = np.zeros((len(products), size, size))
    table[:, *np.triu_indices(size)] = products
    table += np.triu(table, 1).transpose(0, 2, 1)
    mean = table[:, 0, 1:] / table[:, :1, 0]
    spread = table[:, 1:, 1:] / table[:, :1, :1] - mean[:, :, None] * mean[:, None, :]
    variance = np.einsum("nii->ni", spread)
    deviation = np.sqrt(np.where(variance > 1e-12 * (1e-300 + mean ** 2), variance, 0.0))
    scale = np.where(deviation > 0, deviation, np.inf)
    inputs, label = scale[:, :-1], deviation[:, -1:]
    among = spread[:, :-1, :-1] / (inputs[:, :, None] * inputs[:, None, :])
    with_label = spread[:, :-1, -1] / inputs
    ridge = 1 + reg_param * (1 - elastic_net_param) / np.where(label > 0, label, np.nan)[:, 0]
    found = np.zeros_like(with_label)
    for _ in range(MOST_SWEEPS):
        moved = 0.0
        for j in range(found.shape[1]):
            left = with_label[:, j] - np.einsum("nk,nk->n", among[:, j], found) + among[:, j, j] * found[:, j]
            new = np.sign(left) * np.maximum(np.abs(left) - reg_param * elastic_net_param, 0.0) / ridge
            moved = max(moved, np.nanmax(np.abs(new - found[:, j]), initial=0.0))
            found[:, j] = new
        if moved < TOLERANCE:
            break
    return found / inputs


def coefficient_bounds(
    rows: DataFrame, inputs: Sequence[str], label: str, names: Sequence[str], samples: int = SAMPLES,
    reg_param: float = presets.REG_PARAM, elastic_net_param: float = presets.ELASTIC_NET_PARAM,
) -> DataFrame:
    """``feature``, ``lower`` and ``upper``: the 2.5th and 97.5th percentile of each coefficient over all samples.

    Samples with a constant label are left out.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            found = fit_from_products(products, reg_param, elastic_net_param)
            found = found[~np.isnan(found).any(axis=1)]
            yield pa.record_batch([pa.array(list(names) * len(found), pa.string()), pa.array(found.ravel())],
                                  ["feature", "coefficient"])

    fitted = sampled_products(rows, [*inputs, label], samples).select("products") \
        .mapInArrow(fit, "feature string, coefficient double")
    lower, upper = (F.percentile("coefficient", F.lit(p)) for p in (0.025, 0.975))
    return fitted.groupBy("feature").agg(lower.alias("lower"), upper.alias("upper"))
