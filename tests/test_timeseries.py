from marquee.operators import timeseries


def _series(spark, values, start_year=2000):
    rows = [(f"{start_year + i // 12}-{i % 12 + 1:02d}", float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "year_month string, cpi_value double")


def test_row_based_change(spark):
    df = _series(spark, [100] + [105] * 11 + [110])
    got = [r["yoy_pct_change"] for r in timeseries.period_change(df).orderBy("year_month").collect()]
    assert got[:12] == [None] * 12
    assert abs(got[12] - 10.0) < 1e-9


def test_calendar_change_ignores_gaps(spark):
    rows = [("2000-01", 100.0), ("2000-03", 50.0), ("2001-01", 110.0), ("2001-02", 1.0), ("2001-03", 0.0)]
    df = spark.createDataFrame(rows, "year_month string, cpi_value double")
    got = {r["year_month"]: r["yoy_pct_change"] for r in timeseries.period_change_calendar(df).collect()}
    assert abs(got["2001-01"] - 10.0) < 1e-9
    assert got["2001-02"] is None and got["2001-03"] == -100.0 and got["2000-01"] is None


def test_compound_index(spark):
    rates = spark.createDataFrame([("s", "2000-01", 0.0018), ("s", "2000-02", 0.0018), ("t", "2000-01", 0.5)],
                                  "series_id string, year_month string, rate double")
    got = {(r["series_id"], r["year_month"]): r["index_value"]
           for r in timeseries.compound_index(rates, partition_by=["series_id"], base=169).collect()}
    assert got == {("s", "2000-01"): 169.304, ("s", "2000-02"): 169.609, ("t", "2000-01"): 253.5}


def test_missing_months(spark):
    df = spark.createDataFrame([("2008-07",), ("2008-10",), ("2008-11",)], "year_month string")
    assert sorted(r[0] for r in timeseries.missing_months(df).collect()) == ["2008-08", "2008-09"]
    assert timeseries.missing_months(df.limit(0)).count() == 0
