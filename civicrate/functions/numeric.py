"""Arithmetic and row-wise expressions of the census profiles and rates.

Division goes through ``try_divide`` so that a zero or NULL divisor gives
NULL under ANSI mode instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_double(col: Column | str) -> Column:
    """Explicit cast to double; text that is not a number gives NULL."""
    return _c(col).try_cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(to_double(num), to_double(den))


def percent_share(count: Column | str, total: Column | str) -> Column:
    """count / total * 100 as double, in that order; NULL on a zero total."""
    return ratio(count, total) * F.lit(100.0)


def row_max(cols: Sequence[Column | str]) -> Column:
    """Largest value across columns, skipping NULL; NULL if all are NULL."""
    return F.greatest(*[_c(c) for c in cols])


def row_argmax(names: Sequence[str], top: Column, default: str) -> Column:
    """Name of the first column equal to ``top``, else ``default``."""
    return F.coalesce(*[F.when(F.col(n) == top, F.lit(n)) for n in names], F.lit(default))


def label_flag(col: Column | str, label: str) -> Column:
    """Whether the value equals ``label`` (e.g. the largest group is White)."""
    return _c(col) == F.lit(label)


def flag_to_int(col: Column | str) -> Column:
    """1 when the value reads as true, 0 for false, NULL or anything else."""
    return F.when(_c(col).try_cast("boolean"), F.lit(1)).otherwise(F.lit(0))


def weighted_sum(terms: Sequence[tuple[Column | str, int]]) -> Column:
    """Sum of column * weight; NULL if any term is NULL."""
    out = None
    for col, w in terms:
        t = _c(col) * F.lit(w)
        out = t if out is None else out + t
    return out


def binned_mean(bins: Sequence[Column | str], midpoints: Sequence[int], total: Column | str) -> Column:
    """Mean of a histogram: sum(midpoint * bin) / total; NULL if a bin is NULL."""
    return ratio(weighted_sum(list(zip(bins, midpoints))), total)


def binned_median(bins: Sequence[Column | str], midpoints: Sequence[int], total: Column | str) -> Column:
    """Midpoint of the first bin whose running count reaches half the total.

    NULL bins count 0 in the running sum; exactly half picks the lower bin;
    no interpolation. NULL when the bins never reach half the total. Written
    as one projection (no shuffle): 2 * running >= total is the integer form
    of running >= total / 2.
    """
    t = _c(total)
    running = None
    picks = []
    for col, mid in zip(bins, midpoints):
        b = F.coalesce(_c(col), F.lit(0))
        running = b if running is None else running + b
        picks.append(F.when(running * 2 >= t, F.lit(mid)))
    return F.coalesce(*picks)


def soft_threshold(c: Column, t: float) -> Column:
    """sign(c) * max(|c| - t, 0)."""
    return F.signum(c) * F.greatest(F.abs(c) - F.lit(t), F.lit(0.0))
