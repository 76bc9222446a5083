import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from marquee.llm import merkle

SCHEMA = "doc_id long, lang string, text string, root string, size int, place long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def part(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The last node, and the siblings of each node on its way up, by plain recursion."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
    top, above = tree([digest(*run) for run in runs])
    return top, [[(run[:k], run[k + 1:]), *path] for run, path in zip(runs, above) for k in range(len(run))]


def test_manifest_matches_a_plain_tree(spark):
    rows = [(k * 7, "en", f"Text {k}") for k in range(1300)] + [(k, None, None) for k in range(9)] + [(3, "é", "ONE")]
    rows += [(None, "de", "x"), (5, "de", "Y"), (5, "de", "Y"), (5, "de", "A"), (2 ** 60 + 1, "de", "")]
    docs = spark.createDataFrame([(*r, "r", 1, 2) for r in rows], SCHEMA).repartition(5)
    leaf = merkle.leaf(F.col("doc_id"), F.col("text"))
    changed = merkle.leaf(F.col("doc_id"), F.lower("text"))
    found = merkle.manifest(docs.select("*", leaf.alias("leaf"), changed.alias("given")), tree="lang", order="doc_id").collect()

    classes = defaultdict(list)
    for doc_id, lang, text in rows:
        classes[lang].append((doc_id is not None, doc_id or 0, digest(part(doc_id), part(text)), doc_id, text))
    names = sorted(classes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: tree([leaf for _, _, leaf, _, _ in sorted(classes[name], key=lambda r: r[:3])]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    expected = []
    for name, top in zip(names, tops):
        for (_, _, leaf, doc_id, text), path in zip(sorted(classes[name], key=lambda r: r[:3]), trees[name][1]):
            node = digest(part(doc_id), part(text and re.sub("[A-Z]", lambda m: m[0].lower(), text)))
            for before, after in path + top:
                node = digest(*before, node, *after)
            proof = digest(*[x for before, after in path + top for x in before + after])
            expected.append((doc_id, leaf, trees[name][0], root, proof, node, node == root))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r.verified for r in found} == {True, False}


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, "a" * 64)], "doc_id long, lang string, leaf string").withColumn("given", F.col("leaf"))
    row, = merkle.manifest(one, tree="lang", order="doc_id").collect()
    assert row.root == row.subroot == row.folded_root == "a" * 64 and row.verified and row.proof_sha256 == digest()
    assert merkle.manifest(one.limit(0), tree="lang", order="doc_id").count() == 0
