"""The stages of the corpus pipeline on small tables, with ids that are missing or shared."""

import corpus_pipeline
from marquee.llm import sanitise
from tests.llm.test_duplicates import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "en", "web", len(t or ""), "x") for k, t in rows], SCHEMA)


def kept(docs):
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "label"]
    return sorted(((r.doc_id or 0, r.text or "") for r in docs.collect()))


def test_copies_go_and_different_texts_under_one_id_stay(spark):
    one, two, three = words(1, 60), words(2, 60), words(3, 60)
    docs = documents(spark, [(1, one), (2, one), (3, two), (3, three), (3, three), (None, words(4, 60))])
    left = [(0, words(4, 60)), (2, one), (3, two), (3, three)]
    assert kept(corpus_pipeline.different_documents(spark, docs, "")) == sorted(left)
    assert kept(corpus_pipeline.distinct_documents(spark, docs, "")) == sorted([*left[:1], (1, one), *left[2:]])
    own = documents(spark, [(1, one), (2, one), (3, two)])
    assert kept(corpus_pipeline.different_documents(spark, own, "")) == [(2, one), (3, two)]
    assert kept(corpus_pipeline.distinct_documents(spark, own, "")) == [(1, one), (3, two)]


def test_no_address_stays_where_ids_are_missing_or_shared(spark):
    """The addresses are made up for the test."""
    docs = documents(spark, [(None, "write to a@x.org"), (5, "first b@x.org"), (5, "the second is c@x.org."), (6, None)])
    found = sanitise.sanitised(docs)
    assert kept(found) == [(0, "write to [EMAIL]"), (5, "first [EMAIL]"), (5, "the second is [EMAIL]."), (6, "")]
    assert all(r.n_chars == len(r.text or "") for r in found.collect())


def test_good_documents_stay_whatever_further_columns_are_called(spark, scratch):
    good, bad = [f"{words(k, 40)}." for k in range(60)], ["!!! $$$ " * 30 + str(k) for k in range(60)]
    docs = documents(spark, list(enumerate(good + bad)))
    spark.createDataFrame([(k, int(k < 60)) for k in range(120)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert kept(corpus_pipeline.good_documents(spark, docs, scratch)) == list(enumerate(good))
