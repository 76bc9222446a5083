import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import corpus, exact_dedup, line_dedup, simhash
from marquee.llm.components import connected_components

SCHEMA = "doc_id long, text string, keep_id string, component_id string, mark string"


def table(spark, texts):
    """Documents with further columns whose names clash with results."""
    return spark.createDataFrame([(k, t, "x", None, "y") for k, t in enumerate(texts)], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


TEXTS = [None, "", " ", "a", "A", "a", "a\n", words(1, 40), words(1, 40), words(2, 30000), words(2, 30000) + "!", words(2, 30000), ""]


@pytest.mark.parametrize("mark", [exact_dedup.text_fingerprint, lambda text: F.lit(1).cast("long")])
def test_exact_duplicates_match_grouping_by_text(spark, mark):
    rows = exact_dedup.exact_duplicates(table(spark, TEXTS), mark).collect()
    whole = [t or "" for t in TEXTS]
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
        k: (max(i for i, u in enumerate(whole) if u == t), whole.count(t), t not in whole[k + 1:]) for k, t in enumerate(whole)}
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_fingerprints_of_parts_combine():
    data = np.random.default_rng(1).bytes(20000)
    for cut in (0, 1, 4096, 9999, 20000):
        left, right = exact_dedup.fingerprint(data[:cut]), exact_dedup.fingerprint(data[cut:])
        assert exact_dedup.combine(left, right, len(data) - cut) == exact_dedup.fingerprint(data)
    assert exact_dedup.fingerprint(b"ab")[0] == (97 * exact_dedup.BASES[0] + 98) % exact_dedup.PRIMES[0]


def test_large_groups_are_dealt_to_several_tasks(spark, monkeypatch):
    rows = table(spark, TEXTS + [words(1, 50)] * 40)
    exact, near = (sorted(map(tuple, f(rows).collect())) for f in (exact_dedup.exact_duplicates, simhash.near_duplicates))
    monkeypatch.setattr(corpus, "GROUP_ROWS", 3)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(rows).collect())) == exact
    assert sorted(map(tuple, simhash.near_duplicates(rows).collect())) == near
    groups = corpus.pinned(rows.groupBy("text").agg(F.count("*").alias("size")))
    assert corpus.with_groups(rows, groups, "text", "doc_id").count() == rows.where("text is not null").count()


def test_exact_duplicates_statement(spark, data_dir):
    file = f"{data_dir}/sf0.001/documents.parquet"
    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{file}')")
    ours = exact_dedup.exact_duplicates(spark.read.parquet(file))
    assert sorted(map(tuple, ours.collect())) == sorted(con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (200, 201)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {
        **dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_bits_by_hand():
    import xxhash
    text = "One  two\tTHREE four\none two three"
    parts = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[k:k + 3]), 42) for k in range(len(parts) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) & (1 << 64) - 1 == bits
    assert simhash.simhash("Two words") & (1 << 64) - 1 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.simhash(" \n") == 0


def test_blocks_of_a_long_text_give_one_fingerprint(monkeypatch):
    text, whole = words(3, 5000), simhash.simhash(words(3, 5000))
    monkeypatch.setattr(simhash, "word_blocks", lambda t: corpus.word_blocks(t, 500))
    assert simhash.simhash(text) == whole


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    marks = [int(c) for c in centre]
    for c in centre:  # dense groups: copies of a centre with up to four changed bits
        marks += [int(c) ^ sum({1 << int(b) for b in rng.integers(0, 12, rng.integers(0, 5))}) for _ in range(20)]
    signed = np.array(marks, np.uint64).view(np.int64)
    found = {r.node: r.component for r in simhash.near_fingerprints(
        spark.createDataFrame([(int(m),) for m in signed], "fingerprint long"), 2).collect()}
    bits = np.unique(signed).view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits) <= 2
    group = np.unique(signed)
    while True:
        least = np.where(near, group, np.iinfo(np.int64).max).min(axis=1)
        if (least == group).all():
            break
        group = least
    assert {int(k): int(g) for k, g, n in zip(np.unique(signed), group, near.sum(axis=1)) if n > 1} == found


def test_near_duplicates_of_odd_rows(spark):
    rows = simhash.near_duplicates(table(spark, TEXTS)).collect()
    component = {r.doc_id: r.component_id for r in rows}
    assert [component[k] for k in (0, 1, 2, 12, 3, 4, 5, 8)] == [0, 0, 0, 0, 3, 3, 3, 7]
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = "\n".join(words(k, 12) for k in range(100, 112))
    long_line = words(9, 60)
    texts = [f"{words(20, 9)}\n{passage}\n{words(21, 9)}", f"{words(22, 9)}\n{words(23, 9)}\n{passage}", "title\n" + long_line,
             long_line + "\nend", "title", "title", None, ""]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2]
    assert rows[1].removed and len(rows[1].text) < len(texts[1]) - len(passage) / 2 and texts[1].startswith(rows[1].text[:60])
    assert rows[3].text == "end" and rows[4].text == rows[5].text == "title" and rows[6].text == rows[7].text == ""
    assert line_dedup.remove_repeated_passages(table(spark, [])).count() == 0


def test_texts_without_repeats_stay_as_they_are(spark):
    texts = ["", "\n", "a\n\nb", "\n".join(words(k, 4) for k in range(50)), words(1, 70) + "\n" + words(2, 3)]
    rows = {r.doc_id: (r.text, r.removed) for r in line_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert rows == {k: (t, 0) for k, t in enumerate(texts)}


def test_short_repeated_passages_go_whole(spark):
    texts, left = [], []
    for k in range(0, 600, 30):  # two lines in mid-text, and five
        for n, size in ((2, 26), (5, 11)):
            passage = [words(1000 * n + k + j, size) for j in range(n)]
            for at in (0, 10):
                head, tail = words(k + n + at, 9), words(k + n + at + 5, 9)
                texts.append("\n".join([head, *passage, tail]))
                left.append(f"{head}\n{tail}" if at else texts[-1])
    same = "\n".join(["again and again"] * 100)
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(table(spark, [*texts, same])).collect()}
    assert [rows[k] for k in range(len(texts))] == left
    lines = rows[len(texts)].split("\n")
    assert set(lines) == {"again and again"} and len(lines) * 16 < line_dedup.MOST_BYTES + 32


def without_repeats(texts):
    """What must go and what may go, by comparing every run of lines with all lines before it."""
    places, must, may = {}, set(), set()
    lines = [(t or "").split("\n") for t in texts]
    for d, own in enumerate(lines):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(own[a:b])
                size = sum(len(line.encode()) + 1 for line in run)
                earlier = places.setdefault(run, (d, a))
                if earlier[0] == d and earlier[1] + len(run) > a:
                    continue
                if size >= line_dedup.MOST_BYTES:
                    must |= {(d, k) for k in range(a, b)}
                if size >= line_dedup.LEAST_BYTES and (len(run) > 1 or size >= line_dedup.MOST_BYTES):
                    may |= {(d, k) for k in range(a, b)}
    return lines, must, may


def test_removed_lines_match_comparing_every_run(spark):
    rng = random.Random(4)
    signs = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(rng.randrange(5, 40))) for _ in range(40)]
    pool = [words(k, rng.randrange(1, 12)) for k in range(60)] + signs + ["", "}", words(3, 70)]
    passages = [rng.sample(pool, rng.randrange(2, 14)) for _ in range(12)]
    texts = [None, ""]
    for k in range(60):
        parts = [line for _ in range(3) for line in (*rng.choice(passages), f"own line {k} {rng.random()}")]
        texts.append("\n".join(parts[rng.randrange(4):]))
    lines, must, may = without_repeats(texts)
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    short = 0
    for d, own in enumerate(lines):
        sure = [line for k, line in enumerate(own) if (d, k) not in may]
        most = [line for k, line in enumerate(own) if (d, k) not in must]
        left = rows[d].text.split("\n") if rows[d].removed < len(own) else []
        assert len(own) - len(left) == rows[d].removed and len(sure) <= len(left) <= len(most)
        assert not Counter(sure) - Counter(left) and not Counter(left) - Counter(most)
        short += len(most) - len(left)
    assert short and len(must) > 500


def test_rows_that_share_an_id_keep_what_only_they_have(spark):
    passage = "\n".join(words(k, 12) for k in range(6))
    rows = [(1, passage), (2, f"{passage}\nend"), (2, "\n".join(words(50 + k, 12) for k in range(7))), (None, passage)]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([(0, passage), (1, passage), (2, "end"), rows[2]])
