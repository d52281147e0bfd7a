"""Threshold routing of readings: flags, tags, side outputs, merged messages, unions.

Thresholds are parameters; the presets keep each job's own rule at the 37 and
30 degree boundaries (``>`` versus ``<`` versus ``<=``).  Spark ranks NaN above
every number, so each comparison guards NaN explicitly to get IEEE results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.numbers import jvm_double_text

FEVER = 37.0
HIGH = 30.0


def above(c: str | Column, limit: float) -> Column:
    """IEEE ``c > limit``: false for NaN."""
    t = F.col(c) if isinstance(c, str) else c
    return ~F.isnan(t) & (t > F.lit(limit))


def below(c: str | Column, limit: float) -> Column:
    """IEEE ``c < limit``: false for NaN."""
    t = F.col(c) if isinstance(c, str) else c
    return ~F.isnan(t) & (t < F.lit(limit))


def at_most(c: str | Column, limit: float) -> Column:
    """IEEE ``c <= limit``: false for NaN."""
    t = F.col(c) if isinstance(c, str) else c
    return ~F.isnan(t) & (t <= F.lit(limit))


def flag_threshold(readings: DataFrame, limit: float = FEVER, name: str = "fever") -> DataFrame:
    """Add a boolean ``temperature > limit`` column; filters nothing."""
    return readings.withColumn(name, above("temperature", limit))


def tag_split(readings: DataFrame, limit: float = FEVER, high: str = "exception", low: str = "normal") -> DataFrame:
    """Tag each row ``high`` when temperature > limit, else ``low`` (limit and NaN are low)."""
    return readings.withColumn("tag", F.when(above("temperature", limit), F.lit(high)).otherwise(F.lit(low)))


def select_tags(tagged: DataFrame, *tags: str) -> DataFrame:
    """Rows carrying any of ``tags``; selecting every tag returns the input."""
    return tagged.where(F.col("tag").isin(list(tags)))


def route_side_output(readings: DataFrame, limit: float = FEVER, side: str = "temperature_exception") -> DataFrame:
    """``main`` when temperature < limit, else ``side`` (the limit and NaN go to the side)."""
    return readings.withColumn("route", F.when(below("temperature", limit), F.lit("main")).otherwise(F.lit(side)))


def split_routes(routed: DataFrame, column: str = "route") -> dict[str, Column]:
    """Filter predicates for each output of a routed frame, to write from one read."""
    return {"main": F.col(column) == "main", "side": F.col(column) != "main"}


def render_record(readings: DataFrame, wrapper: str = "TemperatureSensor") -> Column:
    """The one-line text record ``TemperatureSensor(id,timestamp,name,temperature,location)``."""
    return F.concat(
        F.lit(wrapper + "("),
        F.concat_ws(
            ",",
            F.coalesce(F.col("id"), F.lit("null")),
            F.col("timestamp").cast("string"),
            F.coalesce(F.col("name"), F.lit("null")),
            jvm_double_text("temperature"),
            F.coalesce(F.col("location"), F.lit("null")),
        ),
        F.lit(")"),
    )


def divert_alerts(readings: DataFrame, limit: float = FEVER) -> DataFrame:
    """Normal rows (<= limit) pass on as text records; the rest become alerts keyed by name.

    Alert messages carry the traveller's name as key and the temperature text as value.
    """
    normal = at_most("temperature", limit)
    return readings.select(
        "*",
        F.when(normal, F.lit("normal")).otherwise(F.lit("alert")).alias("route"),
        F.when(normal, F.lit(None).cast("string")).otherwise(F.col("name")).alias("msg_key"),
        F.when(normal, render_record(readings)).otherwise(jvm_double_text("temperature")).alias("value"),
    )


NORMAL_MESSAGE = "传感器id = {id} , 旅客名 = {name} , 您的体温正常"
ALERT_MESSAGE = "传感器id = {id} , 旅客名 = {name} , 您的体温异常 = {temperature}, 时间 = {timestamp}"


def _fill(template: str, values: dict[str, Column]) -> Column:
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            parts.append(F.lit(head))
        parts.append(F.coalesce(values[name], F.lit("null")))
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def connected_messages(
    routed: DataFrame, normal_template: str = NORMAL_MESSAGE, alert_template: str = ALERT_MESSAGE
) -> DataFrame:
    """Merge both routes of :func:`route_side_output` into one column of sentences."""
    values = {
        "id": F.col("id"),
        "name": F.col("name"),
        "temperature": jvm_double_text("temperature"),
        "timestamp": F.col("timestamp").cast("string"),
    }
    return routed.withColumn(
        "message",
        F.when(F.col("route") == "main", _fill(normal_template, values)).otherwise(_fill(alert_template, values)),
    )


def connect_warning(readings: DataFrame, limit: float = HIGH) -> DataFrame:
    """Differently shaped rows for high and other readings, merged into one schema.

    High (> limit): (id, temperature, "hight temp warning"); otherwise (id, null, "normal").
    """
    high = above("temperature", limit)
    return readings.withColumn("status", F.when(high, F.lit("hight temp warning")).otherwise(F.lit("normal"))).withColumn(
        "temperature", F.when(high, F.col("temperature"))
    )


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; every copy is kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_branches(readings: DataFrame, limit: float = HIGH) -> DataFrame:
    """Bag union of the high, low and all branches, each row labelled with its branch.

    Equivalent to ``union_all(high, low, all)`` but done in one pass over the
    input: every row is emitted once for its high/low branch and once for ``all``.
    """
    side = F.when(above("temperature", limit), F.lit("high")).otherwise(F.lit("low"))
    return readings.withColumn("branch", F.explode(F.array(side, F.lit("all"))))
