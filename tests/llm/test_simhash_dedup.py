"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from folioflow.llm.components import components
from folioflow.llm.simhash_dedup import deal, grow_tree, link, links, near_duplicates, route


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    """Smallest id reachable, by repeated passes over all pairs."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_groups_equal_all_pairs(spark, make_docs):
    rng = random.Random(5)
    base = [" ".join(rng.choice("Abcdefgh") * rng.randint(1, 4) for _ in range(300)) for _ in range(12)]
    texts = ["", None, " \n", "One", "one", "Two words", "Ärger ÄRGER", *base, *base[:3]]
    for text in base:  # one word changed
        words = text.split()
        words[rng.randrange(300)] = "zz"
        texts.append("  ".join(words))
    docs = make_docs([(i * 3, t) for i, t in enumerate(texts)])
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints, 2)
    rows = near_duplicates(spark, docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert len(set(groups.values())) < len(texts) - 10
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_tree_brings_all_partners_together():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, 1000).astype(np.uint64)
    points = np.unique(np.concatenate([points, points[:1000] ^ flips, points[:500] ^ flips[:500] ^ flips[500:]]))
    nodes = grow_tree(points, 200, 2)
    assert len(nodes) > 8
    together = set()
    for _, at in route(points, nodes, 2):
        for place, first in zip(at.tolist(), at[link(points[at], 2)].tolist()):
            together.add((place, first))
    low = np.arange(len(points))
    for _ in range(6):
        for a, b in together:
            low[a] = low[b] = min(low[a], low[b])
    whole = link(points, 2)
    for i, first in enumerate(whole.tolist()):
        assert low[i] == low[first]


@pytest.mark.parametrize("bits, task_rows", [(2, 8192), (2, 150), (1, 150), (4, 150)])
def test_links_connect_what_all_pairs_connect(spark, bits, task_rows):
    """The upper half of the bits has three values, so cells are large and are split by Spark as well as within tasks."""
    rng = np.random.default_rng(bits)
    upper = rng.choice(rng.integers(0, 2**32, 3, dtype=np.uint64), 1500)
    points = upper << np.uint64(32) | rng.integers(0, 2**32, 1500, dtype=np.uint64)
    near = points[:400] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (bits, 400)).astype(np.uint64))
    points = rng.permutation(np.unique(np.concatenate([points, near])))
    rows = spark.createDataFrame(list(zip(points.view(np.int64).tolist(), range(len(points)))), "fingerprint long, doc_id long")
    roots = {r.node: r.root for r in components(links(rows, bits, task_rows, 40)).collect()}
    whole = link(points, bits).tolist()
    assert [roots.get(i, i) for i in range(len(points))] == whole
    assert len(set(whole)) <= len(whole) - 300
    largest = max(r["count"] for r in deal(rows, bits, task_rows).groupBy("cell").count().collect())
    assert (largest > 450) == (task_rows > 450 or bits == 4)  # four bits leave most points near both sides


def test_components_fold_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (95, 95), (7, 3), (7, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 100: 90, 95: 90}
