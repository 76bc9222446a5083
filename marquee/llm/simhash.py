"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

Each text gets 64 bits: the majority, bit by bit, over the hashes of its word
shingles. Texts link if their fingerprints differ in few bits, and linked texts
form a component.

No fingerprint is compared with all others. Its distances to a fixed set of
reference fingerprints, the pivots, are worked out once. By the triangle
inequality, the distances of two linked fingerprints to any pivot differ by no
more than the limit, so a pair is discarded at its largest coordinate
difference and only survivors are compared bit by bit. Candidates meet in
cells: equal bits in some of the equal parts of the fingerprint (among any two
linked fingerprints, enough parts are untouched) and the same slab of distances
to the first pivot, where each fingerprint also joins the next slab. A dense
group of near copies therefore spreads over several cells, and a cell returns
links that span its groups instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.corpus import bodies, pinned, with_groups, word_blocks

SEED = 42
N_PIVOTS = 8


def simhash(text: str, shingle: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 without words.

    Words lie between ASCII white space, A-Z count as lower case, repeated
    shingles count each time, and a text shorter than a shingle is one shingle.
    """
    ones, total, carry = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text.encode("utf-8", "surrogatepass").lower()):
        words = carry + words
        hashes = np.fromiter(map(_hash, zip(*(words[k:] for k in range(shingle)))), np.uint64)
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at:at + (1 << 16)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)
        carry = words[-(shingle - 1):] if shingle > 1 else []
    if not total and carry:
        return int(np.uint64(_hash(carry)).astype(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _hash(words) -> int:
    return xxhash.xxh64_intdigest(b" ".join(words), SEED)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; null counts as empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return bodies(docs).select("doc_id", of("text").alias("fingerprint"))


def pivots(n: int = N_PIVOTS) -> np.ndarray:
    """Fixed reference fingerprints."""
    return np.array([xxhash.xxh64_intdigest(str(k), SEED) for k in range(n)], np.uint64)


def span_cells(cell: np.ndarray, first: np.ndarray, table: np.ndarray, bits: np.ndarray, limit: int) -> np.ndarray:
    """For each row, a row of its group: rows within ``limit`` bits in one cell share a group.

    Rows are sorted by cell and, within it, by ``first``, the distance to one
    pivot. ``table`` holds the distances to the others.
    """
    root = np.arange(len(cell))
    i, step = root[:-1], 1
    while len(i):
        i = i[i + step < len(cell)]
        j = i + step
        near = (cell[i] == cell[j]) & (first[j] - first[i] <= limit)
        i, j = i[near], j[near]  # sorted, so no later row can be nearer either
        apart = root[i] != root[j]
        a, b = i[apart], j[apart]
        for column in table:
            kept = np.abs(column[a] - column[b]) <= limit
            a, b = a[kept], b[kept]
        linked = np.bitwise_count(bits[a] ^ bits[b]) <= limit
        if linked.any():
            for x, y in zip(a[linked].tolist(), b[linked].tolist()):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                root[max(x, y)] = min(x, y)
            while (root[root] != root).any():
                root = root[root]
        step += 1
    return root


def _links(limit: int):
    refs = pivots()

    def spans(df: pd.DataFrame) -> pd.DataFrame:
        bits = df["fingerprint"].to_numpy().view(np.uint64)
        table = [df[f"d{k}"].to_numpy().astype(np.int16) for k in range(1, len(refs))]
        cell = np.cumsum(np.r_[True, (df[["part", "value", "slab"]].to_numpy()[1:]
                                      != df[["part", "value", "slab"]].to_numpy()[:-1]).any(axis=1)])
        root = span_cells(cell, table[0], table[1:], bits, limit)
        own = df["fingerprint"].to_numpy()
        moved = root != np.arange(len(root))
        return pd.DataFrame({"a": own[moved], "b": own[root[moved]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for df in batches:
            df = df if rest is None else pd.concat([rest, df], ignore_index=True)
            last = (df[["part", "value", "slab"]] == df[["part", "value", "slab"]].iloc[-1]).all(axis=1).to_numpy()
            start = len(df) - int(np.argmin(last[::-1])) if not last.all() else 0
            if start:
                yield spans(df.iloc[:start].reset_index(drop=True))
            rest = df.iloc[start:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield spans(rest)

    return run


def near_fingerprints(marks: DataFrame, limit: int = 2) -> DataFrame:
    """(node, component) of the distinct ``fingerprint`` values that have another within ``limit`` bits."""
    parts = limit + 2
    width = -(-64 // parts)
    masks = [((1 << width) - 1) << (width * k) & ((1 << 64) - 1) for k in range(parts)]
    keys = [int(np.uint64(masks[x] | masks[y]).astype(np.int64)) for x, y in combinations(range(parts), 2)]
    refs = [int(p) for p in pivots().astype(np.int64)]
    table = marks.select("fingerprint").distinct().select(
        "fingerprint", *[F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).alias(f"d{k}")
                         for k, p in enumerate(refs)])
    slab = F.floor(F.col("d0") / (limit + 1)).cast("int")
    cells = (table
             .withColumn("at", F.explode(F.array(*[F.struct(F.lit(n).alias("part"),
                                                            F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
                                                   for n, m in enumerate(keys)])))
             .select("fingerprint", *[f"d{k}" for k in range(1, len(refs))], "at.*",
                     F.explode(F.array(slab, slab + 1)).alias("slab")))
    links = (cells.repartition("part", "value", "slab").sortWithinPartitions("part", "value", "slab", "d1")
             .mapInPandas(_links(limit), "a long, b long"))
    return connected_components(links)


def near_duplicates(docs: DataFrame, shingle: int = 3, limit: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id.

    ``component_id`` is the smallest id reachable over links of at most
    ``limit`` differing bits; a document without links is its own. Null and
    empty texts have fingerprint 0 and link like any others; repeated rows stay
    repeated; an empty table gives an empty one.
    """
    marks = pinned(fingerprints(docs, shingle))
    groups = near_fingerprints(marks, limit)
    placed = (marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("texts"))
              .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    least = pinned(placed.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("size")))
    ids = pinned(with_groups(placed, least, "component", "fingerprint").select("fingerprint", "component_id", F.col("texts").alias("size")))
    return with_groups(marks, ids, "fingerprint", "doc_id").select("doc_id", "fingerprint", "component_id")
