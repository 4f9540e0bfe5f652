import datetime as dt

from pyspark.sql import functions as F

from tillstar.functions.dates import dmy_to_year_month, ntz_literal, ntz_micros, parse_iso_date


def test_wall_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(dt.datetime(2022, 3, 13, 2, 30),)], "t timestamp_ntz")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Hong_Kong"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(ntz_micros(F.col("t")).alias("us"), ntz_literal("2023-02-01 00:00:00").alias("lit")).first()
            results.append((row["us"], row["lit"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(set(results)) == 1
    assert results[0] == (int(dt.datetime(2022, 3, 13, 2, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000),
                          dt.datetime(2023, 2, 1))


def test_date_text_parsing(spark):
    df = spark.createDataFrame([("29/02/2024", "2024-02-29"), ("29/02/2023", "2023-02-29"), (None, "2022-1-05")],
                               "dmy string, iso string")
    got = [(r[0], r[1]) for r in df.select(dmy_to_year_month(F.col("dmy")), parse_iso_date(F.col("iso"))).collect()]
    assert got == [("2024-02", dt.date(2024, 2, 29)), (None, None), (None, None)]
