"""Token groups and pair counts against the tokenizer libraries applied to whole texts."""

import os
from collections import Counter, defaultdict

import pytest

from thermoscope.llm import token_alignment as ta
from thermoscope.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def libraries(tokenizers_dir):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, "piece_bpe_32k.model"))


def plain_groups(text, a, b):
    """The groups of one text as lists of ids, from byte offsets; none if the bytes differ."""
    if not text:
        return []
    ids_a, ids_b, want = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text), f" {text}".encode()
    bytes_a = [bytes(ta.BYTE_OF[c] for c in a.id_to_token(i)) for i in ids_a]
    pieces = [b.id_to_piece(i) for i in ids_b]
    bytes_b = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for p, i in zip(pieces, ids_b)]
    if b"".join(bytes_a) != want or b"".join(bytes_b) != want:
        return []
    ends = []
    for tokens in (bytes_a, bytes_b):
        ends.append([sum(map(len, tokens[: i + 1])) for i in range(len(tokens))])
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, e in zip(ids, own) if last < e <= cut] for ids, own in zip((ids_a, ids_b), ends)))
        last = cut
    return groups


TEXTS = [
    "Unglaublich, wie schön: naïve café!", "the cat sat on the mat", "the cat  sat\n\n on  the mat \n", "tail ", "  ", " x", "a  b   c",
    "l'été où ça", "ababab bababa", "x" * 900, "1234567 12,5% don't", "漢字かな交じり文 😀", "▁", "a ▁ b", "tab\t x\r\n  y",
]


def test_groups_and_scores_equal_the_libraries(spark, odd_documents, libraries, tmp_path):
    made = spark.createDataFrame([(100 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").where("length(coalesce(text, '')) < 4000").unionByName(made)
    rows = documents.collect()
    groups = {i: plain_groups(text, *libraries) for i, text in enumerate(r["text"] for r in rows)}
    documents_with, linked = Counter(), defaultdict(Counter)
    for i, own in groups.items():
        linked[i] = Counter((a, b) for of_a, of_b in own for a in of_a for b in of_b)
        documents_with.update(linked[i].keys())
    best = defaultdict(int)
    for (a, _), n in documents_with.items():
        best[a] = max(best[a], n)
    want = Counter()
    for r, i in zip(rows, groups):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[i])
        n_best = sum(n for (a, b), n in linked[i].items() if documents_with[a, b] == best[a])
        count_sum = sum(n * documents_with[p] for p, n in linked[i].items())
        sizes = [sum(len(g[side]) for g in groups[i]) for side in (0, 1)]
        want[r["doc_id"], *sizes, len(groups[i]), linked[i].total(), n_best, count_sum, text] += 1
    found = ta.token_groups(documents, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    found.write.parquet(str(tmp_path / "groups"))
    scores = ta.link_scores(spark.read.parquet(str(tmp_path / "groups")), libraries[1].get_piece_size(), str(tmp_path / "pairs"))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(map(tuple, scores.select(names).collect())) == want


def test_no_documents(spark, no_documents, libraries, tmp_path):
    found = ta.token_groups(no_documents, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    found.write.parquet(str(tmp_path / "groups"))
    groups = spark.read.parquet(str(tmp_path / "groups"))
    assert ta.link_scores(groups, libraries[1].get_piece_size(), str(tmp_path / "pairs")).count() == 0
