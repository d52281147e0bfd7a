import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("thermoscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="thermoscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def edge_readings(spark):
    """Nine hand-made readings around the 30/37 thresholds, window edges and ties."""
    rows = [
        (1, "a", 1000, "n1", 36.5, "p1"),
        (2, "b", 2000, "n2", 37.0, "p2"),
        (3, "a", 14999, "n3", 38.0, "p3"),
        (4, "a", 15000, "n4", 38.0, "p4"),
        (5, "b", 21000, "n5", 30.0, "p5"),
        (6, "a", 3000, "n6", 39.0, "p6"),
        (7, "a", 15500, "n7", 29.5, "p7"),
        (8, "b", 81000, "n8", 37.5, "p8"),
        (9, "a", 4000, "n9", 35.0, "p9"),
    ]
    return spark.createDataFrame(
        rows, "seq bigint, id string, timestamp bigint, name string, temperature double, location string"
    )
