"""Properties: results do not depend on how the input is partitioned, keys stay dense and ordered."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators import cleaning, keys, relational
from marquee.schemas import MOVIES_METADATA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=0, max_size=60, unique=True)


@SETTINGS
@given(values=ids, parts=st.integers(min_value=1, max_value=9), start=st.integers(min_value=0, max_value=10**6))
def test_keys_are_dense_and_ordered(spark, values, parts, start):
    df = spark.createDataFrame([(v,) for v in values], "movie_id bigint").repartition(parts)
    got = sorted((r["movie_id"], r["movie_key"]) for r in keys.append_keys(df, ["movie_id"], "movie_key", start).collect())
    assert [k for _, k in got] == list(range(start + 1, start + 1 + len(values)))


titles = st.one_of(st.none(), st.sampled_from(["", " ", "A", "b", "A "]))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 6)), titles, st.integers(0, 5)), min_size=1, max_size=25)


@SETTINGS
@given(data=rows, parts=st.integers(min_value=1, max_value=7))
def test_cleaning_ignores_partitioning(spark, data, parts):
    base = datetime(2024, 3, 1)
    records = [(m, t, "2001-01-01", 90, 5000, 5000, 1.0, "en", "Drama", "r", base + timedelta(minutes=k))
               for m, t, k in data]
    df = spark.createDataFrame(records, MOVIES_METADATA)
    one = sorted(map(tuple, cleaning.clean_catalog(df.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, cleaning.clean_catalog(df.repartition(parts)).collect()), key=str)
    assert one == many
    rejected = cleaning.rejected_catalog_rows(df.repartition(parts)).count()
    assert rejected + len(one) == len(records)


ratings = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.one_of(st.none(), st.sampled_from([0.5, 3.0, 5.0, 10.0]))),
                   min_size=0, max_size=40)


@SETTINGS
@given(data=ratings, parts=st.integers(min_value=1, max_value=7))
def test_rating_summary_matches_brute_force(spark, data, parts):
    df = spark.createDataFrame(data, "movie_id bigint, rating double").repartition(parts)
    got = {r["movie_id"]: (r["avg_rating"], r["rating_count"]) for r in relational.rating_summary(df).collect()}
    want = {}
    for m, r in data:
        want.setdefault(m, [])
        if r is not None:
            want[m].append(r)
    want = {m: ((sum(v) / len(v)) if v else None, len(v)) for m, v in want.items()}
    assert got.keys() == want.keys()
    for m, (avg, n) in want.items():
        assert got[m][1] == n
        assert (avg is None and got[m][0] is None) or abs(got[m][0] - avg) < 1e-9
