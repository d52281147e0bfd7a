"""Text-producing jobs checked against plain-Python restatements and round trips."""

import decimal
import math
import os

from pyspark.sql import functions as F

from thermoscope.functions.numbers import jvm_double_text
from thermoscope.plans import feed, files


def jvm(x: float) -> str:
    """Reference JVM text of a double with shortest round-trip digits."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    t = decimal.Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(map(str, t.digits))
    exp = t.exponent + len(digits) - 1
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            return sign + digits[: exp + 1].ljust(exp + 1, "0") + "." + (digits[exp + 1 :] or "0")
        return sign + "0." + "0" * (-exp - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)


def test_jvm_double_text(spark):
    values = [37.0, 36.6, 1e7, 9999999.0, 0.001, 0.0009, 1e-4, -0.0, 0.0, float("nan"), float("inf"),
              -float("inf"), 2e23, 1e23, 123456.789, 36.45, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, -38.25]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    got = [r.s for r in df.select(jvm_double_text("t").alias("s")).collect()]
    assert got == [jvm(v) for v in values]


def _fields_back(record: str) -> list[str]:
    assert record.startswith("TemperatureSensor(") and record.endswith(")")
    return record[len("TemperatureSensor(") : -1].split(",")


def test_render_record_round_trip(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    readings = {(r.topic, r.partition, r.offset): r for r in feed.parse_feed_strict(spark, tables).collect()}
    rendered = feed.render_record(spark, tables).collect()
    assert len(rendered) == len(readings)
    for row in rendered:
        r = readings[(row.topic, row.partition, row.offset)]
        f = _fields_back(row.value)
        assert f == [r.id, str(r.timestamp), r.name, jvm(r.temperature), r.location]


def test_fever_alert_diversion(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    readings = {(r.topic, r.partition, r.offset): r for r in feed.parse_feed_lenient(spark, tables).collect()}
    out = feed.fever_alert_diversion(spark, tables).collect()
    assert len(out) == len(readings)
    for row in out:
        r = readings[(row.topic, row.partition, row.offset)]
        if not math.isnan(r.temperature) and r.temperature <= 37:
            expected = ("normal", None, f"TemperatureSensor({r.id},{r.timestamp},{r.name},{jvm(r.temperature)},{r.location})")
        else:
            expected = ("alert", r.name, jvm(r.temperature))
        assert (row.route, row.msg_key, row.value) == expected


def test_connected_fever_messages(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    readings = {(r.topic, r.partition, r.offset): r for r in feed.parse_feed_lenient(spark, tables).collect()}
    for row in feed.connected_fever_messages(spark, tables).collect():
        r = readings[(row.topic, row.partition, row.offset)]
        head = f"传感器id = {r.id} , 旅客名 = {r.name} , "
        if not math.isnan(r.temperature) and r.temperature < 37:
            assert row.message == head + "您的体温正常"
        else:
            assert row.message == head + f"您的体温异常 = {jvm(r.temperature)}, 时间 = {r.timestamp}"


def test_file_exports(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    parsed = files.parse_files_untrimmed(spark, tables).where(F.col("path").startswith("landing/full/")).collect()
    by_line = {(r.path, r.line_no): r for r in parsed}
    records = files.file_to_kafka_records(spark, tables).collect()
    docs = files.file_to_search_index(spark, tables).collect()
    assert len(records) == len(docs) == len(by_line)
    for rec in records:
        r = by_line[(rec.path, rec.line_no)]
        assert rec.value == f"TemperatureSensor({r.id},{r.timestamp},{r.name},{jvm(r.temperature)},{r.location})"
    for d in docs:
        r = by_line[(d.path, d.line_no)]
        assert (d.id, d.timestamp, d.name, d.temperature, d.location) == (
            r.id, str(r.timestamp), r.name, jvm(r.temperature), r.location)
    last = {}
    for r in sorted(parsed, key=lambda r: (r.path.encode(), r.line_no)):
        last[r.id] = jvm(r.temperature)
    hashed = {(h.field): h.value for h in files.file_to_redis_hash(spark, tables).collect()}
    assert hashed == last
