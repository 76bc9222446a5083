from datetime import date, datetime

from pyspark.sql import functions as F

from marquee.functions import (cluster_label, fit_decimal, keep_above, keep_between, overflows, parse_date,
                               return_on_investment, utc_day)


def test_parse_date_forms(spark):
    texts = [" 2001-07-04", "2001-7-4", "2001", "2001-07", "2007-02-30", "2011-13-45", "TBA", "31/12/2005",
             "", None, "2001-07-04 junk", "2001-07-04T10:00", "\t2003-02-01\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["d"] for r in df.select(parse_date("s").alias("d")).collect()]
    assert got == [date(2001, 7, 4), date(2001, 7, 4), date(2001, 1, 1), date(2001, 7, 1), None, None, None,
                   None, None, None, None, None, date(2003, 2, 1)]


def test_floor_and_range(spark):
    df = spark.createDataFrame([(-5,), (0,), (1000,), (1001,), (None,)], "v bigint")
    assert [r[0] for r in df.select(keep_above("v", 1000)).collect()] == [None, None, None, 1001, None]
    rt = spark.createDataFrame([(0,), (1,), (600,), (601,), (None,)], "v int")
    assert [r[0] for r in rt.select(keep_between("v", 1, 600)).collect()] == [None, 1, 600, None, None]


def test_roi(spark):
    df = spark.createDataFrame([(2000, 5000), (4000, 2000), (None, 5000), (0, 5000)], "b bigint, r bigint")
    assert [r[0] for r in df.select(return_on_investment("r", "b")).collect()] == [1.5, -0.5, None, None]


def test_cluster_label(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (None,)], "c int")
    assert [r[0] for r in df.select(cluster_label("c")).collect()] == [
        "Low-rated", "Mid-tier", "Top-rated", "Unclassified", "Unclassified"]


def test_decimal_fit_and_overflow(spark):
    df = spark.createDataFrame([(2.675,), (1_000_000.0,), (999_999.99994,), (float("nan"),), (None,)], "v double")
    rows = df.select(fit_decimal("v", 10, 4).alias("d"), overflows("v", 10, 4).alias("o")).collect()
    assert str(rows[0]["d"]) == "2.6750"
    assert [r["o"] for r in rows] == [False, True, False, False, False]
    assert rows[1]["d"] is None


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(utc_day(F.col("t")).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == date(2024, 1, 1)
