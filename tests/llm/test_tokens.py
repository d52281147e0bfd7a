"""Token files, token counts and packing, held against the tokenizer libraries."""

import os
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
import zstandard

from thermoscope.llm import packing, token_files
from thermoscope.llm.encoding import text_encoder, token_ids
from thermoscope.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def definition(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.json")) as f:
        return f.read()


@pytest.fixture(scope="module")
def library(definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def made_up_texts(n: int) -> list[str]:
    draw = random.Random(3)
    parts = ["the", "ing", "The", "é", "漢", "😀", "\n", "\t", " ", "  ", "▁", "<s>", "<|endoftext|>", "12", "'s", "==", "\x1c", " ", ".", "aaaa"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(n)]


def test_ids_are_those_of_the_library(spark, definition, library):
    rows = spark.createDataFrame([(t,) for t in made_up_texts(1500)], "text string")
    for r in rows.select("text", token_ids("text", definition).alias("ids")).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library(r["text"]), r["text"]


def test_counts_are_those_of_the_library(spark, tokenizers_dir, odd_documents):
    import sentencepiece

    with open(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.createDataFrame([(t,) for t in made_up_texts(1500)], "text string").union(odd_documents.select("text"))
    for r in rows.select("text", token_counts("text", model).alias("n")).collect():
        assert r["n"] == len(library.encode(r["text"] or "")), r["text"]


def test_token_files_round_trip(spark, odd_documents, definition, library):
    folder = os.path.join(tempfile.mkdtemp(), "tokens")
    token_files.write_token_files(odd_documents, folder, lambda: text_encoder(definition, 2), max_file_bytes=2000)
    rows = token_files.read_token_files(spark, folder, 4).orderBy("start").collect()
    want = sorted(((r["doc_id"], r["text"]) for r in odd_documents.collect()), key=lambda r: (r[0] is not None, r[0]))
    assert [r["doc_id"] for r in rows] == [doc_id for doc_id, _ in want]
    start = 0
    for r, (_, text) in zip(rows, want):
        assert np.frombuffer(r["ids"], "<u4").tolist() == [*library(text), 2]
        assert r["start"] == start
        start += len(r["ids"]) // 4
    some = token_files.read_token_files(spark, folder, 2, wanted=[4, 14]).collect()
    assert sorted(r["doc_id"] for r in some) == [4, 14]


def test_token_files_are_plain_zstandard_and_notice_damage(spark, odd_documents, definition):
    folder = os.path.join(tempfile.mkdtemp(), "tokens")
    token_files.write_token_files(odd_documents.where("doc_id = 14"), folder, lambda: text_encoder(definition))
    name = token_files.token_files(spark, folder).first()["name"]
    files, base = token_files.located(folder)
    path = f"{base}/{name}"
    with open(path, "rb") as f:
        data = f.read()
    (_, _, content), = token_files.FileReader(files, path).documents()
    assert zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read() == content
    with open(path, "wb") as f:
        f.write(data[:40] + bytes([data[40] ^ 1]) + data[41:])
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.FileReader(files, path).documents())


def test_no_documents_give_no_files(spark, no_documents, definition):
    folder = os.path.join(tempfile.mkdtemp(), "tokens")
    token_files.write_token_files(no_documents, folder, lambda: text_encoder(definition))
    assert token_files.read_token_files(spark, folder, 2).count() == 0


def pieces_of(frame):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in frame.collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    return pieces, sequences


def made_up_examples(spark):
    draw = random.Random(5)
    rows = []
    for i in range(1200):
        n = draw.choice([0, 1, 5, 40, 100, 101, 350])
        rows.append((i, np.arange(n, dtype="<u4").tobytes(), draw.randint(0, n)))
    return spark.createDataFrame(rows, "doc_id long, ids binary, answer long").repartition(3), rows


@pytest.mark.parametrize("cut", [True, False])
def test_sequences_keep_every_limit_and_every_id(spark, cut):
    examples, rows = made_up_examples(spark)
    packed = packing.pack(examples, loss_tokens="answer", max_tokens=100, max_segments=4, max_loss=60, cut=cut)
    pieces, sequences = pieces_of(packed)
    loss_from = {i: len(ids) // 4 - answer for i, ids, answer in rows}
    for i, ids, _ in rows:
        own = sorted(pieces[i], key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in own) == ids
        assert all(r["example_tokens"] == len(ids) // 4 for r in own)
    full = 0
    for parts in sequences.values():
        parts.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in parts] == [sum(p["length"] for p in parts[:k]) for k in range(len(parts))]
        tokens = sum(r["length"] for r in parts)
        loss = sum(max(0, r["start"] + r["length"] - max(r["start"], loss_from[r["doc_id"]])) for r in parts)
        assert tokens <= 100 and len(parts) <= 4 and loss <= 60
        assert not cut or tokens == 100 or tokens & (tokens - 1) == 0
        full += tokens
    assert full >= 0.7 * 100 * len(sequences) or cut


def test_packing_of_odd_rows(spark, odd_documents, no_documents, definition):
    ids = token_ids("text", definition, 1)
    pieces, _ = pieces_of(packing.pack(odd_documents.withColumn("ids", ids)))
    assert set(pieces) == {r["doc_id"] for r in odd_documents.collect()}
    whole, _ = pieces_of(packing.pack(odd_documents, ids="text", encode=lambda: text_encoder(definition, 1)))
    assert {k: sum(r["length"] for r in v) for k, v in whole.items()} == {k: sum(r["length"] for r in v) for k, v in pieces.items()}
    assert packing.pack(no_documents.withColumn("ids", ids)).count() == 0
    assert packing.pack(spark.createDataFrame([(1, None)], "doc_id long, ids binary")).count() == 0
