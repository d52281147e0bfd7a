"""Language, repetition, benchmark leaks, URL lists and licences on small made-up rows."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from thermoscope.llm import language, licenses, queries, repetition, templates, url_filter


def speak(draw: random.Random, syllables: str, words: int) -> str:
    parts = syllables.split()
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 3))) for _ in range(words))


TONGUES = {"aa": "ka lo mi ru ten", "bb": "sch ung eit lich ver", "cc": "oux ette ment ais que"}


def test_language_of_held_out_texts(spark, odd_documents):
    draw = random.Random(1)
    rows = [(speak(draw, s, draw.randint(8, 300)), name) for name, s in TONGUES.items() for _ in range(60)]
    learned = language.learn_dictionaries(spark.createDataFrame([*rows, (None, "aa"), ("text", None), ("12 %", "dd")], "text string, lang string"))
    assert sorted(learned) == sorted(TONGUES)
    fresh = [(speak(draw, s, 30), name) for name, s in TONGUES.items() for _ in range(40)]
    found = spark.createDataFrame(fresh, "text string, lang string").select("lang", language.language("text", learned).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["f"]["score"] <= 1 for r in found)
    odd = odd_documents.select("text", language.language("text", learned).alias("f")).collect()
    for r in odd:
        no_letter = not any(c.isalpha() for c in r["text"] or "")
        assert (r["f"]["lang"] == "und") == no_letter
        assert not (no_letter and r["f"]["accepted"])


def test_dictionaries_of_copied_texts_and_many_languages(spark):
    """Copies don't thin out the samples, and rare languages are learned too."""
    copied = spark.range(200_000).select(F.concat(F.lit("text "), F.col("id") % 100).alias("text"), F.lit("aa").alias("lang"))
    rare = spark.range(250).select(F.lit("word").alias("text"), F.concat(F.lit("rare"), "id").alias("lang"))
    learned = language.learn_dictionaries(copied.union(rare))
    assert len(learned) == 251
    assert len(set(learned["aa"].split(b"\n"))) == 60


def test_language_without_labels(spark, odd_documents, no_documents):
    assert language.learn_dictionaries(no_documents) == {}
    assert {r[0]["lang"] for r in odd_documents.select(language.language("text", {})).collect()} == {"und"}


def repeats_by_brute_force(words):
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            longest[i] = max(longest[i], n)
    return longest


def test_repetition_equals_brute_force(spark, odd_documents):
    draw = random.Random(2)
    texts = [" ".join(draw.choice("abcd") for _ in range(draw.randint(0, 60))) for _ in range(150)]
    texts += ["x y\nx y\n\n \n\nx y", "a\x1cb a b"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in rows.select("text", repetition.repetition("text", min_repeat=4).alias("m")).collect():
        words = r["text"].encode().split()
        longest = repeats_by_brute_force(words)
        assert r["m"]["longest_repeat"] == max(longest, default=0)
        assert r["m"]["covered_words"] == len({p for i, n in enumerate(longest) if n >= 4 for p in range(i, i + n)})
        assert r["m"]["n_repeat_words"] == len({p for i, n in enumerate(longest) if n >= 3 for p in range(i, i + 3)})
        assert r["m"]["n_words"] == len(words) and r["m"]["word_chars"] == len(b"".join(words).decode())
    assert rows.select(repetition.repetition("text")["n_dup_lines"]).collect()[150][0] == 2
    odd = odd_documents.select("text", repetition.repetition("text").alias("m")).collect()
    assert all(sum(r["m"]) == 0 for r in odd if not (r["text"] or "").strip())


def test_copied_passages_are_repetitive(spark):
    draw = random.Random(4)
    plain, passage = speak(draw, TONGUES["aa"] + " x y z w v", 400), speak(draw, TONGUES["bb"] + " x y z w v", 150)
    rows = spark.createDataFrame([(plain,), (f"{plain} {passage} {plain[:300]} {passage}",), (None,)], "text string")
    assert [r[0] for r in rows.select(repetition.is_repetitive(repetition.repetition("text"))).collect()] == [False, True, False]


ITEM = "A train with Anna on board leaves at 9 and travels 120 km to reach Anna before the rain begins to fall"


@pytest.mark.parametrize("text, found, changed", [
    (f"Some words first. {ITEM}. And some more.", True, False),
    (ITEM.replace("Anna", "Boris").replace("120", "450").replace("km", "miles"), True, True),
    (ITEM.replace("Anna", "Boris", 1), False, None),  # the same name must change everywhere
    ("Nothing of the kind is in this text, which has other words from start to end of it", False, None),
    (None, False, None),
    ("", False, None),
])
def test_benchmark_leaks(spark, text, found, changed):
    documents = spark.createDataFrame([(7, text, "x"), (7, text, "x")], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (1, ITEM)], "item_id long, text string")
    rows = templates.benchmark_leaks(documents, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["reparameterised"]) for r in rows] == ([(7, 1, changed)] if found else [])


LONG_ITEM = (
    "A courier leaves the old harbour with 14 parcels for shops along the river and drops two at each stop until he comes "
    "to Paris where a clerk takes half of what is left so how many parcels remain in the van"
)


@pytest.mark.parametrize("text, changed", [
    (LONG_ITEM.replace("Paris", "New York"), True),
    (LONG_ITEM.replace("each stop", "each single stop"), False),
    (LONG_ITEM.replace("at each stop", "at stop"), False),
    (" ".join(LONG_ITEM.split()[:30]), False),
])
def test_leaks_with_edits_and_of_passages(spark, text, changed):
    """Inserted, dropped and doubled words, and a passage of under half of an item, whose rest is made up."""
    rest = " ".join(f"rest{i}" for i in range(60)) if len(text.split()) == 30 else ""
    documents = spark.createDataFrame([(7, f"some words before {text} and some after")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, f"{LONG_ITEM} {rest}")], "item_id long, text string")
    assert [r["reparameterised"] for r in templates.benchmark_leaks(documents, benchmark).collect()] == [changed]


APPLES = "Tom has 5 apples. Anna has 7 apples. Tom gives 2 to Anna. How many apples does Anna have now?"


@pytest.mark.parametrize("text, changed", [
    (APPLES, False),
    (APPLES.replace("Tom", "Boris").replace("Anna", "Clara"), True),
    (APPLES.replace("Tom", "Boris").replace("Anna", "Clara").replace("7", "9"), True),
    ("Pears cost more. " + APPLES.replace("Tom", "The boy", 1), None),
])
def test_leaks_with_names_that_begin_sentences(spark, text, changed):
    documents = spark.createDataFrame([(7, f"Some words first. {text} And some more.")], "doc_id long, text string")
    rows = templates.benchmark_leaks(documents, spark.createDataFrame([(1, APPLES)], "item_id long, text string")).collect()
    assert len(rows) == 1 and rows[0]["matched_windows"] <= rows[0]["item_windows"]
    assert changed is None or rows[0]["reparameterised"] == changed


def test_leaks_of_empty_tables(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert templates.benchmark_leaks(no_documents, benchmark).count() == 0
    assert templates.benchmark_leaks(odd_documents, benchmark.limit(0)).count() == 0
    assert templates.benchmark_leaks(odd_documents, benchmark).count() == 0


URLS = {
    "HTTPS://Www.Example.NET/en/1?q=/x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
    "http://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
    "http://net": ("net", "", None, None),
    "http://planet/": ("planet", "/", None, None),
    "http://spam.site?x": ("spam.site", "", "spam.site", "block"),
    "x.net/no/scheme": ("", "", None, None),
    "a://b#://c/": ("b", "", None, None),
    None: ("", "", None, None),
}


def test_url_list(spark):
    folder = os.path.join(tempfile.mkdtemp(), "list")
    entries = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("spam.site", None, "block"), (None, "/", "block"), ("net", "/", "block")]
    url_filter.write_url_list(spark.createDataFrame(entries, "host string, path string, verdict string"), folder)
    url = F.col("url")
    rows = spark.createDataFrame([(u,) for u in URLS], "url string")
    rows = rows.select("url", url_filter.host_of(url).alias("host"), url_filter.path_of(url).alias("path"))
    for r in rows.withColumn("v", url_filter.url_verdict("host", "path", folder)).collect():
        assert (r["host"], r["path"], r["v"] and r["v"]["entry"], r["v"] and r["v"]["verdict"]) == URLS[r["url"]]


def test_block_list_of_the_caller(spark, tmp_path):
    spark.createDataFrame([(1, "http://new-spam.test/a"), (2, "http://fine.test/a")], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([("new-spam.test", "", "block")], "host string, path string, verdict string").write.parquet(f"{tmp_path}/spam")
    rows = queries.judge_urls(spark, str(tmp_path), f"{tmp_path}/spam").collect()
    assert {r["page_id"]: r["verdict"] for r in rows} == {1: "block", 2: "allow"}


def test_equal_digests_are_told_apart(spark, monkeypatch):
    folder = os.path.join(tempfile.mkdtemp(), "list")
    url_filter.write_url_list(spark.createDataFrame([("a", "", "block"), ("b", "", "allow")], "host string, path string, verdict string"), folder)
    known = url_filter.UrlList(folder)
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda *_: int(known.first[0]) % 2**64)
    owner = next(t.column("entry")[0].as_py() for d, t in known.parts if d[0] == known.first[0])
    assert [v is not None for v in known.find(["a", "b", "c"])] == [owner == "a", owner == "b", False]


def test_empty_url_list(spark):
    folder = os.path.join(tempfile.mkdtemp(), "list")
    url_filter.write_url_list(spark.createDataFrame([], "host string, path string, verdict string"), folder)
    rows = spark.createDataFrame([("a.b", "/")], "host string, path string")
    assert rows.select(url_filter.url_verdict("host", "path", folder)).first()[0] is None


def test_licences_come_from_the_nearest_directory(spark, odd_documents, no_documents):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("src/a.py", "print(1)\n# Licensed under the Apache License, Version 2.0.\nprint(2)"),
        ("src/b.py", "print(1)"),
        ("src/deep/er/c.py", None),
        ("src/deep/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("src/deeper/d.py", "a license to print this work under the version of a public show"),
        (None, "no path"),
    ]
    rows = spark.createDataFrame([(i, *f, "x") for i, f in enumerate(files)], "id long, path string, text string, license string")
    found = {r["path"]: (r["license"], r["licensed_by"]) for r in licenses.file_licenses(rows, "id").collect()}
    assert found == {
        "LICENSE": ("MIT", None), "src/a.py": ("Apache-2.0", None), "src/b.py": ("MIT", ""), "src/deep/er/c.py": ("GPL-3.0", "src/deep"),
        "src/deep/COPYING.txt": ("GPL-3.0", None), "src/deeper/d.py": ("MIT", ""), None: (None, None),
    }
    odd = odd_documents.withColumn("path", F.concat("key", F.lit("/y")))
    assert licenses.file_licenses(odd, "doc_id").count() == odd.count()
    assert licenses.file_licenses(no_documents.withColumn("path", F.lit("x")), "doc_id").count() == 0


GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful."""


def test_licences_by_header_tag_and_whole_text(spark):
    whole = licenses.licence_texts()
    affero = whole["GPL-3.0"].replace("13. Use with the GNU Affero General Public License.", licenses.AFFERO)
    files = [
        (GPL_HEADER.format(2), "GPL-2.0"),
        (GPL_HEADER.format(3), "GPL-3.0"),
        (GPL_HEADER.format(3).replace("GNU General", "GNU Affero General"), "AGPL-3.0"),
        (GPL_HEADER.format("2.1").replace("GNU General", "GNU Lesser General").replace("program", "library"), "LGPL-2.1"),
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later OR MIT */", "GPL-2.0 OR MIT"),
        ("MIT License\n\nCopyright (c) 2020 Some One\n\n" + whole["MIT"].replace("\n", " "), "MIT"),
        ("print(1)\n# " + whole["BSD-2-Clause"].replace("\n", "\n# ") + "\nprint(2)", "BSD-2-Clause"),
        (whole["BSD-3-Clause"].replace("the copyright holder", "Some One"), "BSD-3-Clause"),
        (affero, "AGPL-3.0"),
        *((text, name) for name, text in whole.items()),
    ]
    rows = spark.createDataFrame(files, "text string, expected string")
    assert [r for r in rows.select("expected", licenses.notice("text")["license"].alias("found")).collect() if r[0] != r[1]] == []


def test_cues_leave_out_no_notice():
    known = licenses.Notices(licenses.NOTICES, 0.7)
    plain = licenses.Notices(licenses.NOTICES, 0.7)
    plain.cues = [""]
    draw = random.Random(6)
    words = " ".join(text for _, text in licenses.NOTICES).lower().split()
    for _ in range(3000):
        text = " ".join(draw.choice(words) for _ in range(draw.randint(1, 6)))
        assert known.best(text) == plain.best(text), text
