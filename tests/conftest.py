import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[*]")
               .appName("thermoflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="thermoflow-test-ckpt-"))
    from thermoflow.session import configure

    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="thermoflow-test-")


def feed_frame(spark, lines, start_seq=1, start_epoch=1_772_409_600):
    """A sensor_feed table built from message texts, one second apart."""
    import datetime as dt

    from thermoflow import schemas

    base = dt.datetime.fromtimestamp(start_epoch, tz=dt.timezone.utc)
    rows = [(start_seq + i, base + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.SENSOR_FEED)


def readings_frame(spark, rows):
    """Readings (seq, id, timestamp, temperature[, arrived_at seconds])."""
    import datetime as dt

    out = []
    for r in rows:
        seq, ident, ts, temp = r[:4]
        clock = r[4] if len(r) > 4 else seq
        out.append((seq, dt.datetime.fromtimestamp(clock, tz=dt.timezone.utc), ident, ts, float(temp)))
    return spark.createDataFrame(
        out, "seq long, arrived_at timestamp, id string, timestamp long, temperature double")
