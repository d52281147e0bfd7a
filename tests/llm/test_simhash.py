"""Near-duplicate groups against all pairs compared one by one."""

import random

import numpy as np
import xxhash

from thermoscope.llm import simhash


def fingerprint_by_definition(text, n):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_definition(prints, most):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(len(prints)):
                if (prints[i] ^ prints[j]).bit_count() <= most and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(900)]
    texts = []
    for _ in range(40):
        text = [draw.choice(words) for _ in range(draw.randint(1, 400))]
        for _ in range(draw.choice([1, 1, 2, 6])):  # copies with a few words changed
            copy = list(text)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(words).upper()
            texts.append(" ".join(copy))
    texts += [None, "", " \n", texts[0], texts[0].upper()]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(rows, 3, 3).collect()}
    prints = [fingerprint_by_definition(t, 3) for t in texts]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["group"] for i in range(len(texts))] == groups_by_definition(prints, 3)


def test_trees_find_every_close_pair():
    draw = np.random.default_rng(0)
    prints = draw.integers(0, 2**63, 6000, dtype=np.uint64)
    near = prints[:800].copy()
    for _ in range(3):
        near ^= np.uint64(1) << draw.integers(0, 64, 800, dtype=np.uint64)
    prints = np.unique(np.concatenate([prints, near]))
    links = [simhash.near_links(prints, np.ones(len(prints), bool), half, 3) for half in (0, 1)]
    found = simhash.spanning(*(np.concatenate(x) for x in zip(*links)))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    want = simhash.spanning(prints[a[a != b]], prints[b[a != b]])
    assert len(want[0]) >= 800 and all((x == y).all() for x, y in zip(found, want))


def test_long_chains_of_links_join(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(200, 100), (200, 100)], "high long, low long")
    found = {r["member"]: r["root"] for r in simhash.group_links(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 200: 100}


def test_odd_rows(spark, odd_documents, no_documents):
    rows = simhash.near_duplicates(odd_documents, 3, 3).collect()
    assert len(rows) == odd_documents.count()
    blank = {r["doc_id"]: r["group"] for r in rows if r["fingerprint"] == 0}
    assert set(blank.values()) == {0} and {0, 1, 2, 3} <= set(blank)
    assert [r["group"] for r in rows if r["doc_id"] is None] == [None]
    assert simhash.near_duplicates(no_documents, 3, 3).count() == 0
