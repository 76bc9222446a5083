import re

from pyspark.sql import functions as F

from marquee.llm import multiset_hash, sanitise, url_filter
from tests.llm.test_duplicates import TEXTS, table, words


def test_fingerprints_ignore_order_and_measure_change(spark):
    lines = [words(k, 12) for k in range(60)]
    texts = ["\n".join(lines), "\n".join(reversed(lines)), "\n".join(lines[:40] + [words(900 + k, 12) for k in range(20)]),
             "\n".join(words(500 + k, 12) for k in range(60)), None, ""]
    rows = {r.doc_id: r.mark for r in multiset_hash.fingerprints(table(spark, texts)).collect()}
    assert rows[0] == rows[1] != rows[2] and rows[4] == rows[5]
    pairs = spark.createDataFrame([(k, rows[0], rows[k]) for k in range(5)], "k int, a array<long>, b array<long>")
    near = {r.k: r.near for r in pairs.select("k", multiset_hash.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near[1] == 1 and 0.5 < near[2] < 0.85 and near[3] < 0.3 and near[4] == 0


def test_sums_add_up_by_paragraph(spark):
    one, two = "first paragraph", "second one"
    rows = [r.mark for r in multiset_hash.fingerprints(table(spark, [one, two, f"{one}\n{two}"])).orderBy("doc_id").collect()]
    n = multiset_hash.SUMS
    assert [(a + b) & (1 << 61) - 1 for a, b in zip(rows[0][:n], rows[1][:n])] == rows[2][:n]
    assert [a + b for a, b in zip(rows[0][n:], rows[1][n:])] == rows[2][n:]


def test_likeness_of_very_long_repetitive_texts(spark):
    line, n = words(1, 5) + "\n", 45_000
    texts = [line * n, line * (n * 2 // 3) + "\n".join(words(k, 5) for k in range(2, n // 3))]
    a, b = (r.mark for r in multiset_hash.fingerprints(table(spark, texts)).orderBy("doc_id").collect())
    pair = spark.createDataFrame([(a, b)], "a array<long>, b array<long>")
    assert len(texts[0]) > 1_000_000 and 0.9 < pair.select(multiset_hash.likeness(F.col("a"), F.col("b"))).first()[0] < 0.95


def test_next_document_by_falling_id(spark):
    docs = table(spark, TEXTS).select("doc_id", F.col("doc_id").alias("own"))
    rows = {r.doc_id: r.next_own for r in multiset_hash.with_next(docs, "own").collect()}
    assert rows == {k: (k - 1) % len(TEXTS) for k in range(len(TEXTS))}
    assert multiset_hash.with_next(docs.where("doc_id = 3"), "own").first().next_own == 3
    assert multiset_hash.with_next(docs.where("false"), "own").count() == 0


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("bad.org", "/x/", "block"), ("spam.net", "/", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://a.ORG/p?q", "https://m.bad.org/x/1#f", "http://bad.org/y", "http://spam.net/1", "http://alias.com/", None, "no url",
            "http://notspam.net/", "http://both.com/a", "http://org", "http://spam.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([("http://alias.com/", "http://spam.net/1"), ("http://both.com/a", "http://spam.net/2"),
                                   ("http://both.com/a", "http://a.org/z")], "source string, target string")
    rows = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, links, rules).collect()}
    assert rows == {0: ("org/", "allow"), 1: ("bad.org/x/", "block"), 2: ("org/", "allow"), 3: ("spam.net/", "block"),
                    4: (None, "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"),
                    9: (None, "allow"), 10: ("spam.net/", "block")}


def test_links_of_a_page(spark):
    html = '<head><link href="/main" rel="canonical"><meta http-equiv="refresh" content="0;url=https://new.com/p"></head>'
    pages = spark.createDataFrame([("http://www.a.com/x/?utm_source=f#top", html), (None, None), ("http://b.com/1?page=2", None)],
                                  "url string, html string")
    found = {(r.source[:14], r.target) for r in url_filter.page_links(pages).collect()}
    assert found == {("http://www.a.c", "http://www.a.com/main"), ("http://www.a.c", "https://new.com/p"),
                     ("http://www.a.c", "https://a.com/x"), ("http://www.a.c", "https://a.com/main"),
                     ("http://b.com/1", "https://b.com/1?page=2")}


def test_links_resolve_like_a_browser_does(spark):
    from urllib.parse import urldefrag, urljoin
    bases = ["http://a.com", "http://a.com/", "https://a.com/x/y/z?q=1/2#f", "https://a.com/x/y/"]
    links = ["y.html", "./y", "../up?a=/b", "../../../far/", "/top", "//b.org/c", "?page=2", "https://c.net/d", "b/c?u=http", "#top", "mailto:me"]
    pairs = [(b, x) for b in bases for x in links]
    rows = spark.createDataFrame(pairs, "base string, link string").select(
        "*", url_filter.whole_address(F.col("link"), F.col("base")).alias("whole")).collect()
    for r in rows:
        assert r.whole == (None if r.link in ("#top", "mailto:me") else urljoin(urldefrag(r.base)[0], r.link)), r
    html = '<link rel="canonical" href="y?a=1&amp;b=2">'
    pages = spark.createDataFrame([("http://www.a.com/x/", html)], "url string, html string")
    assert {tuple(r) for r in url_filter.page_links(pages).collect()} == {
        ("http://www.a.com/x/", "http://www.a.com/x/y?a=1&b=2"), ("http://www.a.com/x/y?a=1&b=2", "https://a.com/x/y?a=1&b=2"),
        ("http://www.a.com/x/", "https://a.com/x")}


# Addresses and numbers made up for the tests; the card number is a well-known example.
ODD = ["a@b.c", "x.y@z@w.de", "@a.b", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "4111111111111112", "+49 (30) 1234-567 .",
       "+1", "a@b.c_d@e.f", None, "", "9" * 5000 + ".1.1.1", "mail me@x.org or +12345678"]


def brute(text):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            if (kind == 0 or kind == 1 and all(len(p) < 5000 and int(p) <= 255 for p in m[0].split(".")) or kind == 3 and 8 <= len(digits) <= 15
                    or kind == 2 and 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0):
                yield kind, *m.span()


def test_protected_data_matches_plain_patterns():
    for text in ODD:
        assert sanitise.protected(text or "") == list(brute(text or "")), text


def test_words_that_reveal_a_person_are_generalised(spark):
    texts = [f"{words(k, 6)} zorblax {words(100 + k, 2)} wrote to jo@mail.org {words(200 + k, 6)} the end" for k in range(8)]
    texts += [f"{words(300 + k, 20)} wrote to the shop" for k in range(400)] + ["only Zorblax here", None]
    rows = {r.doc_id: r.text for r in sanitise.sanitised(table(spark, texts)).collect()}
    assert rows[408] == "only [TERM] here" and rows[409] is None and rows[20] == texts[20]
    assert "[EMAIL]" in rows[0] and "jo@" not in rows[0] and "wrote to" in rows[0]
    assert sanitise.sanitised(table(spark, [])).count() == 0


def test_copies_do_not_clear_a_revealing_word(spark):
    """The name and the number are made up for the test."""
    letters = [f"{words(k, 20)} call zorblax at +12 345 67890 {words(100 + k, 20)}" for k in range(4)]
    texts = letters + letters[:1] * 9 + [words(200 + k, 20) for k in range(400)] + ["only Zorblax here"]
    rows = {r.doc_id: r.text for r in sanitise.sanitised(table(spark, texts)).collect()}
    assert rows[len(texts) - 1] == "only [TERM] here" and "zorblax" not in rows[0]


def test_words_reveal_a_person_from_anywhere_in_the_text(spark):
    """The names, the number and the address are made up for the test."""
    texts = [f"dear zorblax {words(k, 60)} yours +12 345 67890" for k in range(4)]
    texts += ["Quilvor jo@x.org", f"quilvor jo@x.org {words(98, 9)}", f"quilvor jo@x.org {words(99, 9)}"]
    texts += [f"dear reader {words(200 + k, 20)} yours" for k in range(400)] + ["only Zorblax and Quilvor here"]
    rows = {r.doc_id: r.text for r in sanitise.sanitised(table(spark, texts)).collect()}
    assert rows[len(texts) - 1] == "only [TERM] and [TERM] here"
    assert rows[0].startswith("dear [TERM] ") and rows[0].endswith(" yours [PHONE]") and rows[4] == "[TERM] [EMAIL]"


def test_words_of_one_copied_text_stay(spark):
    """The number is made up for the test."""
    letter = f"{words(1, 60)} +12 345 67890 {words(2, 60)}"
    rows = sanitise.sanitised(table(spark, [letter] * 9 + [words(200 + k, 20) for k in range(400)])).collect()
    assert {r.text for r in rows if r.doc_id < 9} == {letter.replace("+12 345 67890", "[PHONE]")}
