import random

import numpy as np

from civicrate.llm import templates
from tests.llm.samples import ODD_TEXTS, frame, sentence


def lines_left(spark, texts):
    rows = templates.drop_recurring_lines(frame(spark, texts)).collect()
    return {r.doc_id: (r.text, r.n_dropped) for r in rows}


def test_repeated_lines_stay_in_the_first_document_only(spark):
    rng = random.Random(6)
    passage = sentence(rng, 60)
    own = [sentence(rng, 12) for _ in range(30)]
    texts = [f"{own[i]}\n{passage if i % 3 else own[0][::-1]}\n\nok" for i in range(30)]
    got = lines_left(spark, texts)
    assert [i for i, (t, _) in got.items() if passage in t] == [1]
    assert all(own[i] in t and "\n" in t for i, (t, _) in got.items())
    assert [i for i, (t, _) in got.items() if t.endswith("\n\nok")] == [0]
    assert sum(n for _, n in got.values()) == 19 + 9 + 29


def test_variable_fields_are_generalised(spark):
    numbered = [f"Session opened for visitor {1000 + i} from gate {i}" for i in range(6)]
    named = [f"The nightly backup of archive {name} has finished without any errors at all"
             for name in ("amber", "birch", "cedar", "dune", "ember", "fjord")]
    prose = ["The nightly backup plans of seven villages were read aloud by their oldest children",
             "The nightly backup singer never knew which songs would follow after her short break"]
    got = lines_left(spark, [f"{a}\n{b}" for a, b in zip(numbered, named)] + prose)
    assert got[0] == (f"{numbered[0]}\n{named[0]}", 0)
    assert all(got[i] == ("", 2) for i in range(1, 6))
    assert [got[6][0], got[7][0]] == prose


def test_short_lines_are_compared_word_for_word(spark):
    texts = [f"All rights reserved.\n版权所有，保留所有权利。\nChapter {i} of 9 10 11\n{i} | 7\n---" for i in (1, 2, 1)]
    got = lines_left(spark, texts)
    assert got == {0: (texts[0], 0), 1: ("Chapter 2 of 9 10 11\n2 | 7\n---", 2), 2: ("1 | 7\n---", 3)}


def test_markup_is_no_variable_field(spark):
    texts = ["click the link <b>alpha</b> <i>beta</i> <u>gamma</u>", "click the link <b>delta</b> <i>eta</i> <u>zeta</u>"]
    assert lines_left(spark, texts) == {i: (t, 0) for i, t in enumerate(texts)}


def test_rows_of_numbers_stay(spark):
    texts = [f"{i} 20 {i * 7} 40 50\nYear {1900 + i} sold {i} tons" for i in range(4)]
    assert lines_left(spark, texts) == {i: (t, 0) for i, t in enumerate(texts)}


def test_odd_texts_stay_and_columns_pass_through(spark):
    got = lines_left(spark, ODD_TEXTS)
    assert {i: t for i, (t, _) in got.items()} == dict(enumerate(ODD_TEXTS))
    docs = frame(spark, ["a b c d e"] * 3)
    repeated = templates.drop_recurring_lines(docs.union(docs))
    assert repeated.columns == [*docs.columns, "n_dropped"]
    assert sorted((r.doc_id, r.n_dropped) for r in repeated.collect()) == [(0, 0)] * 2 + [(1, 1)] * 2 + [(2, 1)] * 2
    assert templates.drop_recurring_lines(docs.limit(0)).count() == 0


def n_left(spark, lines):
    rows = templates.drop_recurring_lines(frame(spark, lines)).collect()
    return sum(bool(r.text) for r in rows)


def test_many_templates_with_the_same_start_are_told_apart(spark):
    words = ["alpha", "bravo", "carol", "delta", "epoch", "frost", "glade", "haven", "inlet", "joker", "karma", "lemon"]
    endings = {w: " ".join(f"{w}{c}" for c in "abcdef") for w in words}
    lines = [f"2024-01-{1 + i:02} 10:{i:02}:00 {i} {endings[w]} user{chr(97 + i)}{w}" for w in words for i in range(6)]
    assert n_left(spark, lines) == len(words)


def test_values_that_recur_are_still_variable(spark):
    users = ["ann", "bob", "cid", "dan", "eve", "fay"]
    endings = ["logged in from the office as", "lost the connection held by", "asked for a new password of"]
    lines = [f"2024-01-{1 + i:02} 10:{i:02}:00 {i} {e} {u} today" for e in endings for i, u in enumerate(users)]
    assert n_left(spark, lines) == len(endings)


def test_different_prose_of_one_length_and_start_stays(spark):
    rng = random.Random(21)
    lines = ["it was the " + sentence(rng, 12) for _ in range(200)]
    assert n_left(spark, lines) == len(lines)


def test_leaders_hold_what_is_mostly_equal():
    lines = np.array([[0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 4, 6], [0, 9, 9, 9, 9, 5], [0, 1, 2, 3, 7, 8], [0, 9, 9, 9, 9, 6]])
    assert templates.similar_to_leaders(lines) == [(1, 0), (4, 2)]


def test_long_lines_that_differ_all_over_are_still_compared(spark):
    rng = random.Random(3)
    words = sentence(rng, 60).split()
    changed = [f"other{i}" if i % 6 == 5 else w for i, w in enumerate(words)]
    assert n_left(spark, [" ".join(words), " ".join(changed)]) == 1


def test_variable_fields_in_other_places_leave_lines_comparable():
    one = [b"open", b"the", b"gate", b"a", b"b", b"c", b"d", b"e", b"f", templates.VARIABLE, b"g", templates.VARIABLE]
    other = one[:3] + [templates.VARIABLE] + one[4:7] + [templates.VARIABLE, b"f", b"h", b"g", b"i"]
    assert set(templates.part_keys(1, one)) & set(templates.part_keys(1, other))


def test_rows_with_different_leaders_are_linked():
    lines = np.ones((4, 20), np.int64)
    for row, places in enumerate([range(4), range(4, 8), range(2), range(4, 6)]):
        lines[row, list(places)] = 2 + row
    found = templates.similar_to_leaders(lines)
    assert {place for pair in found for place in pair} == {0, 1, 2, 3} and len(found) == 3
