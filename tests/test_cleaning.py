from datetime import datetime

from marquee.operators import cleaning
from marquee.schemas import MOVIES_METADATA

T = datetime(2024, 3, 1, 2, 0, 0)
T_LATER = datetime(2024, 3, 1, 3, 0, 0)


def _row(movie_id, title, when=T, genres="Drama", release="2001-07-04", runtime=100, budget=5000,
         revenue=9000, popularity=1.0):
    return (movie_id, title, release, runtime, budget, revenue, popularity, "en", genres, "run_x", when)


def test_dedupe_prefers_titled_row(spark):
    rows = [_row(1, "Kept"), _row(1, None, T_LATER), _row(2, "Old", T), _row(2, "New", T_LATER),
            _row(3, "B"), _row(3, "A"), _row(None, "x"), _row(None, "y")]
    df = spark.createDataFrame(rows, MOVIES_METADATA)
    got = {r["movie_id"]: r["title"] for r in cleaning.dedupe_by_key(df).collect()}
    assert got == {1: "Kept", 2: "New", 3: "A", None: "x"}


def test_clean_catalog_drops_untitled_and_blanks_values(spark):
    rows = [_row(1, "A", budget=1000, revenue=1001, runtime=601, release="junk"),
            _row(2, None), _row(3, "  ", release="2001"), _row(3, "  ")]
    df = spark.createDataFrame(rows, MOVIES_METADATA)
    got = {r["movie_id"]: r for r in cleaning.clean_catalog(df).collect()}
    assert set(got) == {1, 3}
    assert got[1]["budget"] is None and got[1]["revenue"] == 1001 and got[1]["runtime"] is None
    assert got[1]["release_date"] is None
    assert got[3]["title"] == "  "


def test_rejected_rows_complement_clean(spark):
    rows = [_row(1, "A"), _row(1, "A"), _row(1, None, T_LATER), _row(2, None), _row(None, "n"), _row(None, "m")]
    df = spark.createDataFrame(rows, MOVIES_METADATA)
    rejected = cleaning.rejected_catalog_rows(df).collect()
    reasons = sorted((r["movie_id"] if r["movie_id"] is not None else -1, r["reason"]) for r in rejected)
    assert reasons == [(-1, "duplicate"), (-1, "null_movie_id"), (1, "duplicate"), (1, "duplicate"),
                       (2, "null_title")]
    assert len(rejected) + cleaning.clean_catalog(df).count() == len(rows)


def test_explode_tags(spark):
    df = spark.createDataFrame([(1, "Drama| War ||Drama"), (2, None), (3, "drama")], "movie_id bigint, genres string")
    got = sorted((r["movie_id"], r["genre_name"]) for r in cleaning.explode_tags(df).collect())
    assert got == [(1, "Drama"), (1, "Drama"), (1, "War"), (3, "drama")]


def test_complete_cases_drops_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "id int, x double")
    assert [r["id"] for r in cleaning.complete_cases(df, ["x"]).collect()] == [1]


def test_conform_rounds_popularity(spark):
    rows = [_row(1, "A", popularity=1.23456), _row(2, "B", popularity=float("nan"))]
    out = {r["movie_id"]: r for r in cleaning.conform_movies(cleaning.clean_catalog(
        spark.createDataFrame(rows, MOVIES_METADATA))).collect()}
    assert str(out[1]["popularity_score"]) == "1.2346"
    assert out[2]["popularity_score"] is None
    assert str(out[1]["budget_usd"]) == "5000.00"
