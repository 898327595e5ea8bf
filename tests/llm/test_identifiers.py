import random
import re

from civicrate.llm import identifiers
from tests.llm.samples import ODD_TEXTS, frame, sentence

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def plain_seeds(text):
    found = [(m.span(), 0) for m in EMAIL.finditer(text)]
    found += [(m.span(), 1) for m in ADDRESS.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [(m.span(), 2) for m in CARD.finditer(text) if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return [(s, e, identifiers.KINDS[k]) for (s, e), k in sorted(found, key=lambda f: (f[0][0], f[1]))]


def test_seeds_equal_plain_patterns():
    rng = random.Random(10)
    for _ in range(20_000):
        text = "".join(rng.choices("aB1123450._%+-@@.  -()é\n!", k=rng.randint(0, 60)))
        assert identifiers.find_seeds(text) == plain_seeds(text)


def test_contexts_discover_unseen_identifiers(spark):
    """The addresses, names and numbers are made up for the test."""
    rng = random.Random(11)
    texts = [f"{sentence(rng, 8)} reachable: user{i}@mail.example.com {sentence(rng, 8)} 77{i}77" for i in range(12)]
    texts += [f"{sentence(rng, 5)} Reachable: (agent_{i}07) {sentence(rng, 5)}" for i in range(3)]
    texts += [f"{sentence(rng, 5)} reachable: maryann, {sentence(rng, 5)}", f"{sentence(rng, 5)} maryann {sentence(rng, 5)}"]
    texts += [f"reachable: often {'often ' * 40}"]
    texts += ODD_TEXTS
    found = {r.doc_id: [(s.start, s.after, s.kind) for s in r.found]
             for r in identifiers.find_identifiers(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        seeds = plain_seeds(text or "")
        assert [s for s in found[i] if s[2] != identifiers.OTHER] == seeds
        others = [text[a:b] for a, b, kind in found[i] if kind == identifiers.OTHER]
        assert others == ([f"agent_{i - 12}07"] if 12 <= i < 15 else ["maryann"] if i == 15 else [])


def test_repeated_rows_and_empty_table(spark):
    docs = frame(spark, ["call +1 (555) 010-9999 now"])
    assert [len(r.found) for r in identifiers.find_identifiers(docs.union(docs)).collect()] == [1, 1]
    assert identifiers.find_identifiers(docs.limit(0)).count() == 0


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+1" + "-" * 100_000, "a@" * 100_000):
        identifiers.find_seeds(text)


def test_addresses_of_any_length(spark):
    docs = frame(spark, ["0" * 5_000 + ".1.1.1", "0" * 5_000 + "9.1.1.256"])
    assert [len(r.found) for r in identifiers.find_identifiers(docs).collect()] == [1, 0]


def test_contexts_are_whole_words():
    text = "x" * 300 + " 10.0.0.1, " + "Y" * 300
    assert identifiers.words_beside(text, identifiers.find_seeds(text)) == [
        {"text": b"10.0.0.1", "left": b"x" * 300, "right": b"y" * 300}]
