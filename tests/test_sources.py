"""Large text files read in byte ranges, and topics read from a consumer group's commits."""

import gzip
import json

import pytest

from thermoscope.plans import feed
from thermoscope.sources import files, offsets


@pytest.fixture
def small_splits(spark):
    """Lets Spark split small files."""
    names = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"}
    before = {n: spark.conf.get(n) for n in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_of_a_split_file_keep_their_numbers(spark, tmp_path, small_splits):
    many = b"".join(b"%d%s\n" % (i, b"x" * (i * 7 % 40)) for i in range(300)) + b"\n\nend"
    contents = {
        "many.txt": many, "marked.txt": b"\xef\xbb\xbf" + many + b"\n", "mark.txt": b"\xef\xbb\xbf", "long.txt": b"y" * 1000 + b"\r\nz\n",
        "short.txt": b"\xff bad\n", "empty.txt": b"",
    }
    for name, data in contents.items():
        (tmp_path / name).write_bytes(data)
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(many))
    contents["packed.txt.gz"] = many
    lines = files.read_text_folder(spark, str(tmp_path))
    found = {(r["path"], r["line_no"]): bytes(r["v"]) for r in lines.selectExpr("path", "line_no", "cast(value AS binary) AS v").collect()}
    want = {(name, i): line for name, data in contents.items() for i, line in enumerate(data.removesuffix(b"\n").split(b"\n"), 1) if data}
    assert found == want and lines.count() == len(want)
    assert spark.read.text(str(tmp_path / "many.txt"), lineSep="\n").rdd.getNumPartitions() > 10


def test_topic_starts_at_the_commits(spark, data_dir, tmp_path):
    tables, group, topic = f"{data_dir}/sf0.001", "made up", feed.src.DEFAULT_TOPIC
    messages = spark.read.parquet(f"{tables}/sensor_feed.parquet")
    ends = {r["partition"]: r["o"] for r in messages.where(f"topic = '{topic}'").groupBy("partition").agg({"offset": "avg"}).toDF("partition", "o").collect()}
    start = {p: int(o) for p, o in ends.items()}
    rows = [(group, topic, p, o - back) for p, o in start.items() for back in (0, 5)] + [("other", topic, 0, 1)]
    commits = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long")
    n = max(ends) + 2
    assert json.loads(offsets.starting_offsets(commits, group, topic, n)) == {topic: {str(p): start.get(p, -1) for p in range(n)}}

    latest = offsets.latest_commits(commits)
    messages.write.parquet(f"{tmp_path}/topic")
    stream = offsets.from_commits(spark.readStream.schema(messages.schema).parquet(f"{tmp_path}/topic"), latest, group, topic)
    job = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True)
    job.start(f"{tmp_path}/read").awaitTermination()
    read = spark.read.parquet(f"{tmp_path}/read").distinct()
    want = offsets.resume_from_committed(messages, latest, group, topic)
    assert read.count() == want.count() > 0 and read.exceptAll(want).isEmpty()


def test_topic_records_become_messages(spark):
    records = spark.sql("SELECT 't' topic, 0 partition, 7L offset, timestamp'2026-03-02' timestamp, 0 timestampType, "
                        "CAST(NULL AS binary) key, CAST('a,1,n,36.5,p' AS binary) value")
    row = offsets.topic_messages(records).first()
    assert row.asDict().keys() == {"topic", "partition", "offset", "broker_ts", "msg_key", "value"}
    assert (row.msg_key, row.value) == (None, "a,1,n,36.5,p")
