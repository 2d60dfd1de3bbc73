"""Upserting the latest reading per sensor into a JDBC table.

Readings apply in arrival order: each one updates every row of its id, or
inserts one row when none matched.  The final table therefore depends only
on each id's last-arriving reading, so the load reduces the readings to one
row per id (a partial aggregate), writes those in bulk to a staging table
and applies them with one UPDATE and one INSERT in a single transaction.
Running the load twice leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_id(readings: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """The last-arriving reading of each id (greatest ``order``)."""
    last = readings.groupBy(key).agg(
        F.max_by(F.struct("timestamp", "temperature"), F.col(order)).alias("_r"))
    return last.select(key, F.col("_r.timestamp").alias("timestamp"),
                       F.col("_r.temperature").alias("temperature"))


def upsert_result(table: DataFrame, latest: DataFrame, key: str = "id") -> DataFrame:
    """The table after the upsert: rows of ids with a reading carry it
    (duplicates too), other rows stay, unknown ids get one new row."""
    l = latest.select(F.col(key).alias("_k"), F.col("timestamp").alias("_ts"),
                      F.col("temperature").alias("_t"))
    matched = table.join(l, table[key] == l["_k"], "left")
    hit = F.col("_k").isNotNull()
    updated = matched.select(
        key,
        F.when(hit, F.col("_ts")).otherwise(F.col("timestamp")).alias("timestamp"),
        F.when(hit, F.col("_t")).otherwise(F.col("temperature")).alias("temperature"))
    inserted = latest.join(table.select(key), key, "left_anti")
    return updated.unionByName(inserted.select(key, "timestamp", "temperature"))


def upsert_statements(url: str, table: str, staging: str, key: str = "id") -> tuple[str, str]:
    """The UPDATE and the INSERT that apply ``staging`` to ``table``.  MySQL and
    MariaDB read double quotes as text and compare ids without regard to case
    by default, so they get backquotes and a binary comparison."""
    mysql = url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
    time = "`timestamp`" if mysql else '"timestamp"'

    def same(alias: str) -> str:
        return f"{'BINARY ' if mysql else ''}s.{key} = {alias}.{key}"

    match = f"FROM {staging} s WHERE {same(table)}"
    return (f"UPDATE {table} SET {time} = (SELECT s.{time} {match}), temperature = (SELECT s.temperature {match}) "
            f"WHERE EXISTS (SELECT 1 {match})",
            f"INSERT INTO {table} ({key}, {time}, temperature) SELECT s.{key}, s.{time}, s.temperature "
            f"FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {same('t')})")


def apply_upsert(connection, statements, ledger: str | None = None, job: str = "", batch_id: int = 0) -> bool:
    """Run ``statements`` on a JDBC ``connection`` in one transaction.

    With ``ledger``, a table (job, batch), the transaction first moves the job's
    row on to ``batch_id``.  If the row is there already or beyond, the batch was
    applied before: nothing changes, and the answer is False.  So an old batch that
    comes late can never overwrite a newer one."""
    name = job.replace("'", "''")
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        if ledger and not statement.executeUpdate(
                f"UPDATE {ledger} SET batch = {int(batch_id)} WHERE job = '{name}' AND batch < {int(batch_id)}"):
            if statement.executeQuery(f"SELECT batch FROM {ledger} WHERE job = '{name}'").next():
                connection.rollback()
                return False
            statement.executeUpdate(f"INSERT INTO {ledger} (job, batch) VALUES ('{name}', {int(batch_id)})")
        for text in statements:
            statement.executeUpdate(text)
        connection.commit()
        return True
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def connect(spark: SparkSession, url: str, properties: dict):
    """A JDBC connection opened by the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def write_jdbc_upsert(latest: DataFrame, url: str, table: str, properties: dict,
                      staging: str | None = None, key: str = "id", **ledger) -> bool:
    """Apply one-row-per-id ``latest`` to ``table`` at ``url``.

    Rows go in bulk to ``staging`` (replaced each run) from the executors;
    the driver then runs the two set-based statements in one transaction.
    ``ledger``, ``job`` and ``batch_id`` are as in :func:`apply_upsert`.
    """
    staging = staging or f"{table}_staging"
    (latest.write.mode("overwrite")
     .option("createTableColumnTypes", f"{key} VARCHAR(255)")
     .jdbc(url, staging, properties=properties))
    return apply_upsert(connect(latest.sparkSession, url, properties), upsert_statements(url, table, staging, key), **ledger)


def upsert_jdbc(readings: DataFrame, url: str, table: str, properties: dict,
                staging: str | None = None, key: str = "id", order: str = "seq", **ledger) -> bool:
    """Apply readings in arrival order to ``table``: rows of a known id get
    its last reading, unknown ids get one row.  One bulk write and two
    statements, whatever the number of readings."""
    return write_jdbc_upsert(latest_per_id(readings, key, order), url, table, properties, staging, key, **ledger)


def upsert_jdbc_batches(url: str, table: str, properties: dict, ledger: str | None = None, job: str = "upsert"):
    """foreachBatch writer applying each micro-batch with :func:`upsert_jdbc`, and
    noting it in the table ``ledger`` (job VARCHAR, batch BIGINT; default
    ``<table>_batches``), which must exist."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_jdbc(batch, url, table, properties, f"{table}_staging_{batch_id % 2}",
                    ledger=ledger or f"{table}_batches", job=job, batch_id=batch_id)
    return write
