"""Database targets over JDBC: append, and keyed upsert through a staging table.

Rows are written in parallel by Spark's JDBC writer; the upsert then runs a
``MERGE`` (on MySQL an update and an insert in one transaction) on the database, so
no row passes through the Spark driver and a replayed batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType


#: Width of string keys: about the widest that fits a MySQL row of four-byte characters.
KEY_CHARS = 16_000


def _string_columns(df: DataFrame, keys: list[str]) -> str:
    """VARCHAR types for string key columns, which the database must compare.

    Other string columns keep the dialect's own string type, the type Spark also
    binds their nulls with (some dialects use CLOB, which VARCHAR columns reject).
    """
    return ", ".join(
        f"{f.name} VARCHAR({KEY_CHARS})" for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name in keys
    )


def storable(df: DataFrame) -> DataFrame:
    """``df`` with null for NaN and infinities, which most databases can't hold."""
    finite = {f.name: F.when(F.abs(f.name) < float("inf"), F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, DoubleType)}
    return df.withColumns(finite) if finite else df


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, keys: list[str] | None = None) -> None:
    """Insert every row (duplicates kept); ``keys`` are created as comparable VARCHAR columns."""
    writer = storable(df).write.mode("append")
    types = _string_columns(df, keys or [])
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, table, properties=properties or {})


def execute(spark: SparkSession, url: str, statements: list[str], properties: dict[str, str] | None = None) -> None:
    """Run SQL statements on the database from the driver, in one transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for statement in statements:
                stmt.executeUpdate(statement)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def mysql_statements(table: str, staging: str, keys: list[str], update: list[str], insert: list[str]) -> list[str]:
    """The effect of ``merge_statement`` for MySQL and MariaDB, which have no ``MERGE``."""

    def q(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    sets = ", ".join(f"t.{q(c)} = s.{q(c)}" for c in update)
    cols = ", ".join(q(c) for c in insert)
    vals = ", ".join(f"s.{q(c)}" for c in insert)
    return [
        f"UPDATE {table} t JOIN {staging} s ON {on} SET {sets}",
        f"INSERT INTO {table} ({cols}) SELECT {vals} FROM {staging} s LEFT JOIN {table} t ON {on} WHERE t.{q(keys[0])} IS NULL",
    ]


def merge_statement(table: str, staging: str, keys: list[str], update: list[str], insert: list[str]) -> str:
    """``MERGE`` that updates ``update`` columns of matched keys and inserts unseen keys.

    Column names are quoted, as Spark's JDBC writer creates them.
    """

    def q(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in update)
    cols = ", ".join(q(c) for c in insert)
    vals = ", ".join(f"s.{q(c)}" for c in insert)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def upsert(
    collapsed: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    update: list[str],
    staging: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Upsert one row per key: matched keys change only ``update``; new keys are inserted whole.

    ``collapsed`` must already hold one row per key (see ``stats.upsert_plan``).
    """
    staging = staging or f"{table}_STAGE"
    writer = storable(collapsed).write.mode("overwrite").option("truncate", "true")
    types = _string_columns(collapsed, keys)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, staging, properties=properties or {})
    names = (table, staging, keys, update, collapsed.columns)
    mysql = url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
    execute(collapsed.sparkSession, url, mysql_statements(*names) if mysql else [merge_statement(*names)], properties)
