from thermoflow.sources import from_rows


def test_from_rows(spark):
    df = from_rows(spark, [("sensor_1", 1547718199, 35.8), ("sensor_6", 1547718201, 15.4)])
    assert [tuple(r) for r in df.collect()] == [("sensor_1", 1547718199, 35.8), ("sensor_6", 1547718201, 15.4)]
