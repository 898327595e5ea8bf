"""Find stretches of text that repeat themselves, such as looping model output or stuck templates.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, for the smallest such period. It spans at least ``LEAST_WORDS`` words
and ``LEAST_REPEATS`` periods, and no neighbouring word extends it.

Each word of a run occurs in it at least ``LEAST_REPEATS`` times. A word that is
rarer within a segment therefore lies in no run, and splits the segment there. In
the shorter parts other words become rare, so splitting goes on until nothing
changes. Ordinary prose is gone by then. What survives is scanned lag by lag: a
run leaves a long stretch of words equal to those one lag ahead, which shows at
evenly spaced samples, so a segment of n words costs about n log n comparisons
and not n squared.

Null, empty and short texts have no runs. Texts are looked at whole, each on its
own, so repeated rows get equal results. Words are split at ASCII white space and
compared as they are written.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_REPEATS = 3
SAMPLES_PER_LAG = 8

RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("strongest", RUN), ("text", pa.string())])


class Run(NamedTuple):
    """A run's first word, number of words and period."""

    start: int
    length: int
    period: int


def surviving_segments(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, after) of the segments in which each word is frequent enough for a run."""
    places = np.arange(len(codes))
    segment = np.zeros(len(codes), np.int64)
    while len(places) >= LEAST_WORDS:
        _, word, counts = np.unique(segment * len(codes) + codes[places], return_inverse=True, return_counts=True)
        keep = counts[word] >= LEAST_REPEATS
        places = places[keep]
        breaks = np.flatnonzero(np.diff(places) > 1) + 1
        edges = np.concatenate([[0], breaks, [len(places)]])
        sizes = np.diff(edges)
        if keep.all():
            for first, size in zip(edges[:-1].tolist(), sizes.tolist()):
                yield int(places[first]), int(places[first]) + size
            return
        segment = np.repeat(np.arange(len(sizes)), sizes)
        long = sizes[segment] >= LEAST_WORDS if len(places) else np.zeros(0, bool)
        places, segment = places[long], segment[long]


def stretches(equal: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """(first, after) of the stretches of at least ``least`` true values."""
    ends = np.concatenate([[-1], np.flatnonzero(~equal), [len(equal)]])
    for i in np.flatnonzero(np.diff(ends) > least).tolist():
        yield int(ends[i]) + 1, int(ends[i + 1])


def scan_lags(codes: np.ndarray) -> Iterator[Run]:
    """All runs of a segment, by period.

    ``reach`` holds for each word how far the runs of smaller periods that contain it go. Within
    one of these, words repeat at multiples of its period too; such stretches are passed over.
    """
    size = len(codes)
    reach = np.zeros(size, np.int64)
    for lag in range(1, size // LEAST_REPEATS + 1):
        least = max(LEAST_WORDS, LEAST_REPEATS * lag) - lag
        step = max(1, lag // SAMPLES_PER_LAG)
        sampled = codes[:size - lag:step] == codes[lag::step]
        for first, after in stretches(sampled, least // step):
            low, high = max(0, (first - 1) * step + 1), min(size - lag, after * step)
            while high - low >= least and reach[low + step] >= low + step + 2 * lag:
                low = int(reach[low + step]) - 2 * lag + 1
            if high - low < least:
                continue
            for start, end in stretches(codes[low:high] == codes[low + lag:high + lag], least):
                run = Run(low + start, end - start + lag, lag)
                if reach[run.start] < run.start + run.length:
                    own = reach[run.start:run.start + run.length]
                    np.maximum(own, run.start + run.length, out=own)
                    yield run


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of a list of words, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    return sorted((run._replace(start=first + run.start) for first, after in surviving_segments(codes)
                   for run in scan_lags(codes[first:after])), key=lambda run: (run.start, run.period))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that belong to no run, or only to the first period of each of theirs."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        dropped[run.start + run.period] += 1
        dropped[run.start + run.length] -= 1
    return [word for word, depth in zip(words, np.cumsum(dropped).tolist()) if not depth]


def collapse_runs(text: Column) -> Column:
    """A struct with the text's ``runs``, the ``strongest`` of them, and the ``text`` with each run cut to one period.

    The strongest run has the most periods; the first one wins ties, then the one
    with the smaller period. It is null without runs. The text's words are joined
    by single spaces; a null text stays null.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,"
                 "strongest:struct<start:bigint,length:bigint,period:bigint>,text:string>")
    def collapse(texts: pa.Array) -> pa.Array:
        found = []
        for content in texts:
            words = (content.as_py() or b"").split()
            runs = find_runs(words)
            best = min(runs, key=lambda r: (-Fraction(r.length, r.period), r.start, r.period), default=None)
            kept = b" ".join(without_repeats(words, runs) if runs else words)
            found.append({"runs": [run._asdict() for run in runs], "strongest": best and best._asdict(),
                          "text": kept if content.is_valid else None})
        return pa.array(found, FOUND)

    return collapse(text.cast("binary"))
