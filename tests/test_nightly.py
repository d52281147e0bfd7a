"""The daily jobs on a database: what the runs leave is what the queries say, and a repeated run changes nothing."""

from pyspark.sql import functions as F

from thermoscope.operators import stats
from thermoscope.plans import files
from thermoscope.sinks import jdbc


def test_times_at_the_ends_of_their_range(spark):
    ends = [-(1 << 63), -(1 << 43), 0, 1 << 43, (1 << 63) - 1]
    rows = spark.createDataFrame([("p", i, "s", t, None, 36.0, None) for i, t in enumerate(ends)],
                                 "path string, line_no long, id string, timestamp long, name string, temperature double, location string")
    found = files.with_event_times(rows).select("line_no", F.unix_seconds("event_ts")).collect()
    assert sorted(tuple(r) for r in found) == [(0, None), (1, -(1 << 43)), (2, 0), (3, 1 << 43), (4, None)]
    arrived = rows.withColumn("broker_ts", F.timestamp_seconds(F.lit(3600)))
    profile = stats.arrival_delay_profile(arrived).first()
    assert (profile.readings, profile.late_1m, profile.ahead) == (5, 3, 2)
