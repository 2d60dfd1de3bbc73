"""Run any job standalone, e.g. with spark-submit from the repository root:

    PYTHONPATH=. spark-submit thermoflow/plans/cli.py sensor_alert_job \\
        --tables /data/tables --result /data/out/alerts --set threshold=12

``--tables`` is the folder of input tables, ``--output`` the job's own sink
folder (for jobs that write one), ``--result`` where the returned rows are
written as parquet (omit to print a count), and ``--set key=value`` passes a
setting (numbers and booleans are converted).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from thermoflow.plans import batch, streams


def _value(text: str):
    low = text.lower()
    if low in ("true", "false"):
        return low == "true"
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def job_table() -> dict:
    jobs = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = job_table()
    parser = argparse.ArgumentParser(description="Run a thermoflow job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--output", help="folder for the job's own sink, if it has one")
    parser.add_argument("--result", help="write the returned rows here as parquet")
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)

    fn = jobs[args.job]
    settings = dict(item.split("=", 1) for item in args.set)
    kwargs = {k: _value(v) for k, v in settings.items()}
    if args.output and "output_dir" in inspect.signature(fn).parameters:
        kwargs["output_dir"] = args.output
    spark = SparkSession.builder.appName(f"thermoflow-{args.job}").getOrCreate()
    result = fn(spark, args.tables, **kwargs)
    if args.result:
        result.write.mode("overwrite").parquet(args.result)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
