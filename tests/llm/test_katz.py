"""The back-off model against a plain one that holds all counts in dictionaries."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from thermoscope.llm import katz


def tokens_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*lowered.encode().split(), None]


class PlainModel:
    def __init__(self, texts):
        split = [tokens_of(t) for t in texts]
        self.words = Counter(w for own in split for w in own)
        self.pairs = Counter(p for own in split for p in zip(["begin", *own], own))
        self.totals = Counter(h for own in split for h in ["begin", *own[:-1]])
        self.n = sum(self.words.values())
        self.by_word, self.by_pair = self.discount(self.words), self.discount(self.pairs)
        self.unknown = (1 + sum(c * (1 - self.by_word(c)) for c in self.words.values())) / (self.n + 1)

    def discount(self, counts):
        d = katz.discounts([sum(c == r for c in counts.values()) for r in range(1, 7)])
        return lambda c: d[c] if c <= 5 else 1.0

    def unigram(self, w):
        c = self.words[w]
        return c * self.by_word(c) / (self.n + 1) if c else self.unknown

    def probability(self, h, w):
        after = {b: c for (a, b), c in self.pairs.items() if a == h}
        if w in after:
            return after[w] * self.by_pair(after[w]) / (self.totals[h] + 1)
        left = (1 + sum(c * (1 - self.by_pair(c)) for c in after.values())) / (self.totals[h] + 1)
        return left * self.unigram(w) / (1 - sum(map(self.unigram, after)))


@pytest.mark.parametrize("slots", [1, 7])
def test_scores_equal_those_of_a_plain_model(spark, slots):
    draw = random.Random(8)
    words = [f"W{int(draw.paretovariate(0.8))}" for _ in range(4000)]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 40))) for _ in range(150)] + [None, " ", "all new words here", "é É"]
    rows = spark.createDataFrame([(i, t, i % 4 != 1) for i, t in enumerate(texts)], "doc_id long, text string, train boolean")
    model = PlainModel([t for i, t in enumerate(texts) if i % 4 != 1])
    vocabulary = [*model.words, "unknown"]
    for h in ["begin", *random.Random(1).sample(sorted(k for k in model.words if k), 5), "never seen"]:
        assert math.isclose(sum(model.probability(h, w) for w in vocabulary), 1, rel_tol=1e-9)
    found = {r["doc_id"]: r for r in katz.score_texts(rows.repartition(3), F.col("train"), slots=slots).collect()}
    assert set(found) == set(range(len(texts)))
    for i, text in enumerate(texts):
        own, r = tokens_of(text), found[i]
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), model.n)
        assert r["n_known"] == sum(w in model.words for w in own)
        base = sum(math.log10((model.words[w] + 1) / (model.n + len(model.words) + 1)) for w in own)
        score = sum(math.log10(model.probability(h, w)) for h, w in zip(["begin", *own], own))
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and math.isclose(r["score"], score, rel_tol=1e-9), (i, text)


def test_odd_rows_and_no_training_text(spark, odd_documents, no_documents):
    for train in (F.lit(True), F.lit(False), F.lit(None).cast("boolean")):
        rows = katz.score_texts(odd_documents, train).collect()
        assert len(rows) == odd_documents.count() and all(r["score"] <= 0 for r in rows)
    assert katz.score_texts(no_documents, F.lit(True)).count() == 0
