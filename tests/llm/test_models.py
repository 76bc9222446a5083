import random

from marquee.llm import language_id, quality
from tests.llm.test_duplicates import table

SYLLABLES = {"xx": "ka to mi ru se no", "yy": "strom grad blitz kvar", "zz": "eau oui elle ché"}


def sentence(lang, seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(n))


def test_languages_held_out_and_odd_texts(spark):
    rows = [(k, sentence(lang, k), lang) for k, lang in enumerate(list(SYLLABLES) * 30)] + [(900, None, "xx"), (901, "a", None)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == sorted(SYLLABLES)
    texts = [sentence(lang, 1000 + k) for k, lang in enumerate(list(SYLLABLES) * 10)] + [None, "", "12 !?", sentence("yy", 5, 90000)]
    found = {r.doc_id: r for r in language_id.identify(table(spark, texts), model).collect()}
    right = sum(found[k].lang_pred == lang for k, lang in enumerate(list(SYLLABLES) * 10))
    assert right >= 29 and found[33].lang_pred == "yy"
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (30, 31, 32))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_without_labels_every_language_is_unknown(spark):
    model = language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(table(spark, ["abc", None]), model).collect()} == {"und"}


def test_quality_held_out_and_odd_texts(spark):
    def text(k):
        good = sentence("xx", k)
        return good if k % 2 else " ".join(w.upper() + "!!" for w in good.split())

    rows = [(k, text(k), None, k % 2) for k in range(200)] + [(900, "a", 1, None), (901, None, None, 1)]
    model = quality.fit(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label int"))
    found = quality.score_quality(table(spark, [text(1000 + k) for k in range(40)] + [None, ""]), model).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in found if r.doc_id < 40) >= 38
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 42
    assert quality.score_quality(table(spark, []), model).count() == 0


def test_pairs_in_linear_time_equal_all_pairs():
    import numpy as np
    rng = np.random.default_rng(2)
    model = quality.QualityModel(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    at, value = np.array([1, 4, 7, 8]), rng.normal(size=4)
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    assert np.isclose(model.scores(at, value, np.array([0]))[0][0], 0.3 + model.weights[at] @ value + pairs)
