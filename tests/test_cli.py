from thermoflow.plans import cli


def test_every_job_is_runnable_by_name():
    jobs = cli.job_table()
    for name in ["word_count_batch", "word_count_to_text", "sensor_alert_job", "event_window_min_job",
                 "stream_rolling_max", "jdbc_temperature_upsert"]:
        assert name in jobs


def test_setting_values_are_converted():
    assert cli._value("12") == 12 and cli._value("2.5") == 2.5
    assert cli._value("true") is True and cli._value("60 seconds") == "60 seconds"


def test_runs_a_job_and_writes_its_rows(spark, small_tables, tmp_path):
    out = str(tmp_path / "top")
    cli.main(["top_words", "--tables", small_tables, "--set", "k=3", "--result", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
