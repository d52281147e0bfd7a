"""Common lines against a plain count, and an index that documents join and leave."""

import random
from collections import Counter

import numpy as np
import pytest

from thermoscope.llm import line_dedup


def key_of(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def plain(texts, least, indexed=None):
    """What stays of each text if lines of ``least`` documents or more go."""
    counts = Counter(k for t in (texts if indexed is None else indexed) for k in {key_of(x) for x in (t or "").split("\n")} if k)
    rows = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[key_of(x)] < least]
        rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(rows)


def make_texts(n, seed):
    """Made-up texts whose lines are drawn with very uneven frequency, some with odd ends."""
    draw = random.Random(seed)
    ends = ["", " ", "\r", "\t", "\xa0"]
    return ["\n".join(f"{draw.choice(['Line', 'lINE', 'é'])} {int(draw.paretovariate(0.7))}{draw.choice(ends)}" for _ in range(draw.randint(0, 12))) for _ in range(n)]


def found(spark, texts, index):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    result = line_dedup.drop_common_lines(rows, index).collect()
    assert sorted(r["doc_id"] for r in result) == list(range(len(texts)))
    return Counter((r["n_lines"], r["n_dropped"], r["kept"]) for r in result)


@pytest.mark.parametrize("heavy", [3, 10_000])
def test_documents_join_and_leave(spark, tmp_path, monkeypatch, heavy):
    monkeypatch.setattr(line_dedup, "HEAVY", heavy)
    first, second = make_texts(300, 1) + [None, "", " \n ", "x"], make_texts(200, 2)
    frames = [spark.createDataFrame([(t,) for t in texts], "text string") for texts in (first, second)]
    one, both, back = (str(tmp_path / name) for name in ("one", "both", "back"))
    line_dedup.update_line_index(frames[0], one, min_documents=5)
    line_dedup.update_line_index(frames[1], both, previous=one)
    line_dedup.update_line_index(frames[1], back, previous=both, remove=True)
    assert found(spark, first, one) == plain(first, 5)
    assert found(spark, first, both) == plain(first, 5, first + second)
    assert found(spark, first, back) == plain(first, 5)


def test_odd_and_no_documents(spark, odd_documents, no_documents, tmp_path):
    for name, documents in (("odd", odd_documents), ("none", no_documents)):
        line_dedup.update_line_index(documents, str(tmp_path / name), min_documents=2)
        texts = [r["text"] for r in documents.collect()]
        rows = line_dedup.drop_common_lines(documents, str(tmp_path / name)).collect()
        assert Counter((r["n_lines"], r["n_dropped"], r["kept"]) for r in rows) == plain(texts, 2)


def test_filter_keeps_its_members():
    draw = np.random.default_rng(3)
    keys = draw.integers(0, 1 << 63, (60_000, 2), np.uint64)
    own = line_dedup.CuckooFilter.of(keys[:20_000])
    assert own.add(keys[20_000:30_000]) and own.has(keys[:30_000]).all()
    own.remove(keys[:10_000])
    assert own.has(keys[10_000:30_000]).all()
    assert own.has(keys[:10_000]).mean() < 0.001 and own.has(keys[30_000:]).mean() < 0.001
    assert not own.add(draw.integers(0, 1 << 63, (own.table.size, 2), np.uint64)) and own.has(keys[10_000:30_000]).all()
