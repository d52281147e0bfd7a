"""The corpus pipeline on made-up documents: what must go goes, and clean documents stay."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    draw = random.Random(7)

    def text(words, syllables):
        parts = syllables.split()
        return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(2, 4))) for _ in range(words))

    one, other = "ka lo mi ru ten sol pa ve", "sch ung eit lich ver tz au ein"
    item = text(30, one)
    rows = [(i, text(200, one if i % 2 else other), "aa" if i % 2 else "bb") for i in range(40)]
    copy = rows[3][1]
    rows += [(40, copy, "aa"), (41, copy.replace("ka", "KA"), "aa"), (42, "too short", "aa"), (43, text(8, one) * 40, "aa")]
    rows += [(44, f"{text(100, one)} {item} {text(100, one)}", "aa"), (45, None, "aa"), (46, "1 2 3 " * 5 + " ".join(map(str, range(100))), None)]
    documents = [(i, t, lang, "made-up", len(t or "")) for i, t, lang in rows]
    tables = str(tmp_path)
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r["doc_id"] for r in packed} == set(range(40))
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns


def test_null_and_repeated_ids(spark, tmp_path):
    """One row of each group stays and only leaking texts go, whatever the ids of these made-up documents."""
    draw = random.Random(8)
    one, two, three, item = (" ".join(f"{draw.choice('bdfgk')}{draw.randint(0, 999)}x" for _ in range(80)) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (5, two), (5, three), (None, item), (5, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    named = docs.withColumns({"row": F.lit(77), "digest": F.lit("mine"), "place": F.lit(True)})
    for stage in (corpus_pipeline.one_of_each, corpus_pipeline.without_benchmark):
        assert {tuple(r)[2:] for r in stage(spark, named, str(tmp_path)).collect()} == {(77, "mine", True)}
    kept = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept) == sorted([(1, one), (5, two), (5, three), (5, item)])
    kept = [tuple(r) for r in corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted(rows[:7], key=str)
