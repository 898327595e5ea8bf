"""Property checks against brute-force Python versions of the rules (inputs generated for the tests)."""

from __future__ import annotations

import csv
import io
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from civicrate import presets
from civicrate.operators import cleaning
from civicrate.sources import lines
from tests.rows import raw_frame, raw_row

CONTROL = "".join(chr(i) for i in range(0x21))
_value = st.one_of(
    st.just(""), st.just(" "), st.just("\t"), st.just(" "),
    st.text(alphabet=string.ascii_letters + " \t", min_size=1, max_size=6),
)


def _python_trim(v):
    return None if v is None else v.strip(CONTROL)


def _python_keep(fields, allow_trailing=True):
    blank = [(_python_trim(fields[f]) or "") == "" for f in presets.CHECKED_FIELDS]
    if not allow_trailing:
        return not any(blank)
    seen_blank = False
    for b in blank:
        if b:
            seen_blank = True
        elif seen_blank:
            return False
    return True


@settings(max_examples=10, deadline=None)
@given(st.lists(st.fixed_dictionaries({f: _value for f in presets.CHECKED_FIELDS}), min_size=1, max_size=40),
       st.booleans())
def test_completeness_matches_brute_force(spark, records, allow_trailing):
    rows = [raw_row(line_number=i, **rec) for i, rec in enumerate(records)]
    got = sorted(r["line_number"] for r in cleaning.ingest_complaints(
        raw_frame(spark, rows), allow_trailing=allow_trailing, keep=["line_number"]).collect())
    want = [i for i, rec in enumerate(records) if _python_keep(rec, allow_trailing)]
    assert got == want


_field_text = st.text(alphabet='ab ,"x', max_size=5)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(_field_text, min_size=3, max_size=3), min_size=1, max_size=30))
def test_parser_round_trips_csv_written_by_python(spark, records):
    texts = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(rec)
        texts.append(buf.getvalue())
    df = spark.createDataFrame([("f.csv", i, t) for i, t in enumerate(texts)],
                               "source_file string, line_number long, line string")
    got = {r["line_number"]: (r["a"], r["b"], r["c"]) for r in lines.parsed(lines.tokenize(df), ("a", "b", "c")).collect()}
    for i, rec in enumerate(records):
        if texts[i] in ("", "a,b,c"):
            continue
        assert got[i] == tuple(v if v != "" else None for v in rec)
