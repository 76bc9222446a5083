"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Every row is a leaf. The leaves of one class (a language, say) form a tree in
which ``FAN`` neighbours become their hash until one node is left; the classes'
last nodes form a tree of their own, whose last node stands for the dataset. A
row's proof is the other nodes of each run on its way up: with them anyone can
work the root out from the row alone.

Trees are cut into superblocks of ``BLOCK`` neighbours. On the way up each
superblock becomes one node. On the way down a superblock's nodes meet, in one
group, the outer nodes that its rows' proofs need beyond it; the lower part of
the tree is then rebuilt there, joined to the outer part and folded up to the
root. A group never has more than ``BLOCK`` nodes, however large a class is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import pinned, small
from marquee.operators.keys import append_keys

FAN = 8
DEPTH = 3
BLOCK = FAN ** DEPTH


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values: Column) -> Column:
    """The hash of a row's values: each with its length in bytes before it, or ``-`` if null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """The runs of each level of a superblock, and its last node.

    A superblock that is a ``whole`` tree ends with one node; others always have ``DEPTH`` levels.
    """
    found = []
    while len(nodes) > 1 if whole else len(found) < DEPTH:
        found.append(["".join(nodes[k:k + FAN]) for k in range(0, len(nodes), FAN)])
        nodes = [digest(run) for run in found[-1]]
    return [*found, nodes]


def siblings(found: list[list[str]], place: int) -> Iterator[str]:
    """The hashes before and after a node in its run, from each level of a superblock."""
    for runs in found[:-1]:
        place, at = divmod(place, FAN)
        yield runs[place][:64 * at]
        yield runs[place][64 * (at + 1):]


def folded(node: str, proof: list[str]) -> str:
    """The root that a node and its siblings lead to."""
    for before, after in zip(proof[::2], proof[1::2]):
        node = digest(before + node + after)
    return node


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's ``place`` in its tree and the tree's ``size``."""
    ranked = append_keys(nodes, ["tree", *order], "rank", 0)
    trees = pinned(ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("size")))
    return ranked.join(small(trees), "tree").withColumn("place", F.col("rank") - F.col("first")).drop("rank", "first")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _above(nodes: DataFrame) -> DataFrame:
    """One node (tree, place, size, node) for each superblock."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1], "size": -(-size // BLOCK),
                             "node": levels(block["node"].tolist(), size <= BLOCK)[-1]})

    return (_blocks(nodes).select("tree", "block", "place", "size", "node").groupBy("tree", "block")
            .applyInPandas(reduce, "tree string, place long, size long, node string"))


def _proofs(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """(tree, place, proof, subroot, root) for inner nodes, given each superblock's outer part."""
    def join(block: pd.DataFrame, beyond: pd.DataFrame) -> pd.DataFrame:
        block, far = block.sort_values("place"), beyond.iloc[0]
        found = levels(block["node"].tolist(), int(block["size"].iloc[0]) <= BLOCK)
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "node": block["node"],
                             "proof": [[*siblings(found, k), *far["proof"]] for k in range(len(block))],
                             "subroot": far["subroot"], "root": far["root"]})

    return (_blocks(nodes).select("tree", "block", "place", "size", "node").groupBy("tree", "block")
            .cogroup(outer.groupBy("tree", "block"))
            .applyInPandas(join, "tree string, place long, node string, proof array<string>, subroot string, root string"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of superblocks from ``nodes`` up, and the last node of every tree."""
    steps, tops = [nodes], []
    while True:
        higher = pinned(_above(steps[-1]))
        tops.append(higher.where("size = 1").select("tree", "node"))
        higher = higher.where("size > 1")
        if higher.isEmpty():
            break
        steps.append(higher)
    last = tops[0]
    for more in tops[1:]:
        last = last.unionByName(more)
    return steps, last


def _descend(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """The outer part of each superblock of the lowest level; ``above`` has that of each whole tree."""
    outer = None
    for nodes in reversed(steps):
        done = (above.join(small(pinned(nodes.where(F.col("size") <= BLOCK).select("tree").distinct())), "tree", "left_semi")
                .select("tree", F.lit(0).cast("long").alias("block"), "proof", "subroot", "root"))
        outer = done if outer is None else outer.unionByName(done)
        if nodes is steps[0]:
            return outer
        outer = pinned(_proofs(nodes, outer).select("tree", F.col("place").alias("block"), "proof", "subroot", "root"))


def manifest(rows: DataFrame, tree: str, order: str, leaf_col: str = "leaf", given_col: str = "given") -> DataFrame:
    """One row per leaf: its order column, leaf, subroot, root, proof_sha256, folded_root and verified.

    Trees are the values of ``tree``, null first and then by their bytes; in a
    tree, leaves ascend by ``order``, null first, equal ones by leaf. ``leaf_col``
    has the leaves that the manifest is made of and ``given_col`` the ones to be
    verified against it. Repeated rows are leaves of their own. An empty table
    gives an empty result.
    """
    # No name begins with "=" alone, so null, written as the empty text, is a tree apart and comes first.
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    kind = rows.schema[order].dataType.simpleString()
    rows = pinned(rows.select(named.alias("tree"), F.col(order).alias("id"), F.col(leaf_col).alias("node"), F.col(given_col).alias("given")))
    # As text, ids with nulls among them pass through pandas unchanged.
    leaves = _numbered(rows, ["id", "node"]).withColumn("id", F.col("id").cast("string"))
    steps, subroots = _climb(leaves)
    subroots = pinned(subroots)
    classes, top = _climb(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"]))
    root = top.select("tree", F.array().cast("array<string>").alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    names = classes[0].select(F.col("name"), F.col("place"))
    above = (_proofs(classes[0], _descend(classes, pinned(root))).join(names, "place")
             .select(F.col("name").alias("tree"), "proof", F.col("node").alias("subroot"), "root"))

    def verify(block: pd.DataFrame, beyond: pd.DataFrame) -> pd.DataFrame:
        block, far = block.sort_values("place"), beyond.iloc[0]
        found = levels(block["node"].tolist(), int(block["size"].iloc[0]) <= BLOCK)
        proofs = [[*siblings(found, k), *far["proof"]] for k in range(len(block))]
        return pd.DataFrame({"id": block["id"], "leaf": block["node"], "subroot": far["subroot"], "root": far["root"],
                             "proof_sha256": [digest("".join(p)) for p in proofs],
                             "folded_root": [folded(g, p) for g, p in zip(block["given"], proofs)]})

    found = (_blocks(leaves).groupBy("tree", "block").cogroup(_descend(steps, pinned(above)).groupBy("tree", "block"))
             .applyInPandas(verify, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"))
    return found.select(F.col("id").cast(kind).alias(order), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
