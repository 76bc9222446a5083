from datetime import datetime

from marquee.schemas import CPI_OBSERVATIONS, MOVIES_METADATA
from marquee.sources.csv_io import read_csv, write_csv
from marquee.sources.observations import flatten_observations, latest_series


def test_csv_round_trip_is_lossless(spark, scratch):
    # Made-up catalogue rows for the test, with awkward text on purpose.
    rows = [
        (1, ' Quoted "title", with comma ', "2001-07", 90, 2000, None, float("nan"), "EN ", "a| b", "r", datetime(2024, 3, 1, 2, 0, 0, 123456)),
        (2, "line\nbreak", None, None, None, -1, 0.1234, None, "", "r", datetime(2024, 3, 1, 2, 0, 1)),
        (None, "", "  2001 ", 0, 0, 0, None, "日本語", None, "r", datetime(2024, 3, 1, 2, 0, 2)),
    ]
    df = spark.createDataFrame(rows, MOVIES_METADATA)
    path = f"{scratch}/movies"
    write_csv(df.repartition(2), path)
    back = read_csv(spark, path, MOVIES_METADATA)

    def norm(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)
    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, df.collect()), key=str)


def test_observations_flatten_and_latest(spark):
    rows = [
        ("S", datetime(2024, 1, 1), "u", {"observations": [{"date": "2000-01-01", "value": "1.5"},
                                                           {"date": "2000-02-01", "value": "."}]}),
        ("S", datetime(2024, 2, 1), "u", {"observations": [{"date": "2000-01-01", "value": "1.7"},
                                                           {"date": "2000-02-01", "value": "2.0"}]}),
        ("S", datetime(2024, 3, 1), "u", {"observations": [{"date": "2000-02-01", "value": "."}]}),
        ("N", datetime(2024, 3, 1), None, None),
        ("E", datetime(2024, 3, 1), None, {"observations": []}),
    ]
    df = spark.createDataFrame(rows, CPI_OBSERVATIONS)
    assert flatten_observations(df).count() == 3
    got = {r["year_month"]: r["cpi_value"] for r in latest_series(df, "S").collect()}
    assert got == {"2000-01": 1.7, "2000-02": 2.0}
