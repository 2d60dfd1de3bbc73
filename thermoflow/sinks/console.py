"""Labelled printing, done by the tasks that hold the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thermoflow.session import ship_package


def _printer(label: str | None):
    start = f"{label}> (" if label else "("

    def print_batches(batches):
        for batch in batches:
            columns = [["" if v is None else str(v) for v in column.to_pylist()] for column in batch.columns]
            if batch.num_rows:
                print("\n".join([f"{start}{','.join(row)})" for row in zip(*columns)]), flush=True)
            yield batch.slice(0, 0)
    return print_batches


def print_rows(df: DataFrame, label: str | None = None) -> None:
    """Print every row as ``label> (v1,v2,...)`` from the executors, never
    collecting the rows on the driver."""
    ship_package()
    df.mapInArrow(_printer(label), df.schema).write.format("noop").mode("overwrite").save()


def print_stream(df: DataFrame, label: str | None = None, checkpoint: str | None = None,
                 trigger: dict | None = None):
    """Print a streaming DataFrame each micro-batch under ``label``."""
    def each_batch(batch: DataFrame, _epoch: int) -> None:
        print_rows(batch, label)

    writer = df.writeStream.foreachBatch(each_batch)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def printing_batches(write, outputs, show=print_rows):
    """A foreachBatch writer that runs ``write`` and then prints what it got and made.

    ``outputs(batch, batch_id)`` names the tables to print by label; all come from
    the one micro-batch, so the source is read once.  A batch that is run again
    after a failure is printed again."""
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        for label, rows in outputs(batch, batch_id).items():
            show(rows, label)
    return run_batch


def write_console(df: DataFrame, label: str | None = None, checkpoint: str | None = None,
                  trigger: dict | None = None):
    """Print a table now, or start a query printing a stream, under ``label``."""
    if df.isStreaming:
        return print_stream(df, label, checkpoint, trigger)
    print_rows(df, label)
    return None
