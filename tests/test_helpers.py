"""Small column helpers and operators used across the jobs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from civicrate.functions.dates import parse_received
from civicrate.functions.numeric import flag_to_int, label_flag, to_double
from civicrate.functions.text import strip_parens
from civicrate.operators.modeling import correlations


def test_flags_and_casts(spark):
    df = spark.createDataFrame([("White", "true"), ("Black", "TRUE"), (None, "no"), ("White", None)],
                               "g string, f string")
    rows = df.select(label_flag("g", "White").alias("w"), flag_to_int("f").alias("i"),
                     to_double(F.lit("12.5")).alias("d")).collect()
    assert [r["w"] for r in rows] == [True, False, None, True]
    assert [r["i"] for r in rows] == [1, 1, 0, 0]
    assert rows[0]["d"] == 12.5


def test_strip_parens(spark):
    df = spark.createDataFrame([("Elm (North)",)], "n string")
    assert df.select(strip_parens("n")).first()[0] == "Elm North"


def test_a_receipt_time_must_match_as_a_whole(spark):
    texts = ["07/04/2019 06:05:09 PM", "07/04/2019 06:05:09 PM\x85", "07/04/2019 06:05:09 PM\n", " 07/04/2019 06:05:09 PM"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_received("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False, False]


def test_correlations_of_two_rows_stay_within_one(spark):
    rng = random.Random(1)
    names = [f"c{i}" for i in range(40)]
    table = spark.createDataFrame([[rng.random() for _ in names] for _ in range(2)], names)
    found = [r.correlation for r in correlations(table, names[:20], names[20:]).collect()]
    assert {round(c, 9) for c in found} == {-1.0, 1.0} and max(map(abs, found)) <= 1.0
