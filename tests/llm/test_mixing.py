import math
import random
from collections import Counter

from civicrate.llm import mixing
from tests.llm.samples import frame


def drift(weights, slots, blocks):
    """The most blocks that a source is ever away from its weight."""
    turns, period, total = mixing.schedule(slots), sum(slots.values()), sum(weights.values())
    assert sorted(t for own in turns.values() for t in own) == list(range(period))
    most = 0
    for lane, own in turns.items():
        for now in range(0, blocks, 97):
            held = now // period * len(own) + sum(t < now % period for t in own)
            most = max(most, abs(held - now * weights[lane] / total))
    return most


def test_no_source_drifts_from_its_weight():
    assert mixing.whole_weights({"a": 3, "b": 2, "c": 1, "d": 1.0}) == {"a": 3, "b": 2, "c": 1, "d": 1}
    assert sum(mixing.whole_weights({"a": 0.5, **{f"s{i}": 0.025 for i in range(20)}}).values()) == 40
    rng = random.Random(9)
    for _ in range(40):
        weights = {f"s{i}": rng.choice([1, 2, 3, 5, 0.25, 40]) for i in range(rng.randint(1, 30))}
        assert drift(weights, mixing.whole_weights(weights), 12_000) < 1


def test_thousands_of_sources_each_get_their_share():
    weights = {f"s{i}": 1 + i % 7 for i in range(2_000)}
    slots = mixing.whole_weights(weights)
    assert slots == weights and {lane: len(own) for lane, own in mixing.schedule(slots).items()} == weights


def test_weights_without_a_short_period_are_rounded_slightly():
    weights = {"a": math.pi, "b": math.e, "c": 1e-9}
    slots = mixing.whole_weights(weights)
    total = sum(slots.values())
    assert total <= mixing.MOST_SLOTS + 3 and all(n >= 1 for n in slots.values())
    assert abs(slots["a"] / total - math.pi / sum(weights.values())) < 2e-6


def test_order_holds_the_target_weights_and_every_document(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 4)
    sources = ["big"] * 3000 + ["small"] * 1000 + [None] * 500 + ["rare"] * 8
    docs = frame(spark, ["t"] * len(sources), sources=sources)
    rows = sorted(mixing.mix_sources(docs, {"big": 2, "small": 1, "": 1}).collect(), key=lambda r: r.position)
    assert sorted(r.doc_id for r in rows) == list(range(len(sources)))
    assert len({r.position for r in rows}) == len(rows)
    start = Counter(r.source for r in rows[:1200])
    assert abs(start["big"] - 2 * start["small"]) <= 8 and abs(start["small"] - start[None]) <= 8


def test_repeated_rows_and_empty_table(spark):
    docs = frame(spark, ["a", None])
    rows = mixing.mix_sources(docs.union(docs)).collect()
    assert len(rows) == 4 and len({r.position for r in rows}) == 4
    assert mixing.mix_sources(docs.limit(0)).columns == [*docs.columns, "position"]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_every_source_of_many_keeps_a_place_of_its_own(spark):
    sources = [f"s{i % 700}" for i in range(2_800)]
    rows = mixing.mix_sources(frame(spark, ["t"] * len(sources), sources=sources)).collect()
    assert len({r.position for r in rows}) == len(rows) == len(sources)
    assert {r.position // mixing.BLOCK_DOCUMENTS for r in rows} == set(range(700))
