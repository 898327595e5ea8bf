import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civicrate.llm import simhash
from civicrate.operators.components import connected_components
from tests.llm.samples import ODD_TEXTS, frame, sentence


def plain_fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(ids, prints, radius):
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            low = min(label[b] for b, y in zip(ids, prints) if (x ^ y).bit_count() <= radius)
            if low < label[a]:
                label[a], changed = low, True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [sentence(rng, 300) for _ in range(12)]
    edited = [t.replace(" ", "  ", 3).replace(t.split()[k], "changed", 1) for k, t in enumerate(base * 3)]
    texts = base + edited + base[:4] * 5 + ODD_TEXTS
    rows = simhash.group_near_duplicates(frame(spark, texts)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r.doc_id: r.print % (1 << 64) for r in rows} == dict(enumerate(prints))
    want = reachable(list(range(len(texts))), prints, 2)
    assert {r.doc_id: r.component_id for r in rows} == want and len(set(want.values())) < len(set(prints))


def test_every_link_within_the_radius_is_found(spark):
    """Chains of close fingerprints, with differences in any bits, and more of them than a tile holds."""
    rng = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for _ in range(300):
        x = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.add(x)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                x ^= 1 << bit
    prints = sorted(prints)
    table = spark.createDataFrame(
        [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(prints)], "print bigint, owner bigint")
    want = reachable(list(range(len(prints))), prints, 2)
    groups = {r.node: r.component for r in connected_components(simhash.linked_fingerprints(table)).collect()}
    assert {i: groups.get(i, i) for i in want} == want


def test_crowded_bit_ranges_are_compared_in_blocks(spark):
    """Varied copies of one text: all fingerprints share most of their bits."""
    rng = random.Random(6)
    prints = sorted({sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))) for _ in range(900)})
    table = spark.createDataFrame(
        [(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(prints)], "print bigint, owner bigint")
    want = reachable(list(range(len(prints))), prints, 2)
    groups = {r.node: r.component for r in connected_components(simhash.linked_fingerprints(table, crowd=50)).collect()}
    assert {i: groups.get(i, i) for i in want} == want

    one_key = table.withColumn("key", F.lit(7))
    streams = simhash.in_streams(one_key, 50).groupBy("stream").count().collect()
    assert len(streams) > 100 and max(r["count"] for r in streams) < 200


def test_tiles_link_like_all_pairs():
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 1 << 12, 3_000, dtype=np.uint64))
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    links = list(simhash.links_within(prints, np.arange(len(prints)), 1))
    a, b = simhash.contract(*(np.concatenate(side) for side in zip(*links)))
    label = reachable(list(range(len(prints))), prints.tolist(), 1)
    assert dict(zip(a.tolist(), b.tolist())) == {i: low for i, low in label.items() if i != low}


def test_repeated_rows_and_empty_table(spark):
    docs = frame(spark, ["a b c d", "x"])
    assert simhash.group_near_duplicates(docs.union(docs)).count() == 4
    assert simhash.group_near_duplicates(docs.limit(0)).count() == 0
