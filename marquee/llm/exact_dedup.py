"""Exact duplicates by composable polynomial fingerprints, checked byte for byte.

A text's bytes are the digits of a number in a fixed base, taken modulo two
primes. Chunks are hashed on their own and joined by arithmetic alone (shift
the left value by the right one's length and add), so a huge text needs no more
memory than a chunk. Texts with equal fingerprints and lengths are candidates:
each is compared, chunk by chunk, with the candidate of the largest id. Texts
that turn out different form a new round among themselves, so colliding
fingerprints cost time but never a wrong result.

Copies of one text may be a third of all rows. Groups are found by a
pre-aggregated count, and the text to compare with is repeated once for every
``SHARE`` copies, so that no task gets a whole group. Ids are dealt to groups in
larger shares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marquee.llm.corpus import bodies, pinned, with_groups

PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
CHUNK = 4096
SHARE = 512
PIECE_CHARS = 1 << 16

# Powers of the bases for the digits of one chunk. A sum of CHUNK products stays under 2**53, so floats are exact.
_POWERS = np.array([[pow(b, CHUNK - 1 - k, p) for k in range(CHUNK)] for b, p in zip(BASES, PRIMES)], np.float64).T


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """The fingerprint of two joined byte strings from those of its parts."""
    return tuple((x * pow(b, right_length, p) + y) % p for x, y, b, p in zip(left, right, BASES, PRIMES))


def fingerprint(data: bytes) -> tuple[int, int]:
    """Residues of the whole byte string; (0, 0) if it is empty."""
    digits, whole = np.frombuffer(data, np.uint8), len(data) // CHUNK
    total = (0, 0)
    for at in range(0, whole, 256):
        block = digits[at * CHUNK:min(at + 256, whole) * CHUNK].reshape(-1, CHUNK).astype(np.float64)
        for residues in (block @ _POWERS).astype(np.int64).tolist():
            total = combine(total, residues, CHUNK)
    rest = digits[whole * CHUNK:]
    if len(rest):
        total = combine(total, (rest.astype(np.float64) @ _POWERS[CHUNK - len(rest):]).astype(np.int64).tolist(), len(rest))
    return total


@F.pandas_udf(LongType())
def text_fingerprint(texts: pd.Series) -> pd.Series:
    pairs = (fingerprint(t.encode("utf-8", "surrogatepass")) for t in texts)
    return pd.Series([x << 31 | y for x, y in pairs], dtype="int64")


def _pieces(texts: DataFrame, *keep: str) -> DataFrame:
    """The texts cut into numbered pieces of bounded size."""
    starts = F.sequence(F.lit(0), F.floor((F.greatest(F.length("text"), F.lit(1)) - 1) / PIECE_CHARS).cast("int"))
    return (texts.select(*keep, "text", F.explode(starts).alias("piece"))
            .select(*keep, "piece", F.expr(f"substring(text, piece * {PIECE_CHARS} + 1, {PIECE_CHARS})").alias("part")))


def _compare(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """(doc_id, keep_id, same) for candidates (doc_id, keep_id, size), the kept ones left out."""
    shares = F.ceil(F.col("size") / SHARE).cast("int")
    found = texts.join(candidates, "doc_id")
    copies = _pieces(found.where("doc_id <> keep_id").withColumn("share", F.pmod(F.xxhash64("doc_id"), shares).cast("int")),
                     "doc_id", "keep_id", "share")
    kept = _pieces(found.where("doc_id = keep_id").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))),
                   "keep_id", "share").withColumnRenamed("part", "kept_part").distinct()
    pairs = copies.join(kept, ["keep_id", "share", "piece"], "left")
    return pairs.groupBy("doc_id", "keep_id").agg(F.min(F.coalesce(F.col("part") == F.col("kept_part"), F.lit(False))).alias("same"))


def exact_duplicates(docs: DataFrame, mark=text_fingerprint) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical; null counts as empty. Of equal texts the
    largest id stays. A repeated row counts as a further copy in
    ``group_size``. An empty table gives an empty result. ``mark`` may be any
    function of the text column; a weak one only means more comparing.
    """
    texts = bodies(docs)
    marks = pinned(texts.select("doc_id", mark("text").alias("mark"), F.octet_length("text").alias("bytes"),
                                F.sha2("text", 256).alias("text_sha256")))
    key = ["mark", "bytes"]
    open_ids = marks.select("doc_id", *key)
    settled = None
    while True:
        groups = pinned(open_ids.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size")).where("size > 1"))
        candidates = with_groups(open_ids, groups, key, "doc_id").select("doc_id", "keep_id", "size").distinct()
        compared = pinned(_compare(texts, candidates))
        same = compared.where("same").select("doc_id", "keep_id")
        settled = same if settled is None else settled.unionByName(same)
        other = compared.where("not same").select("doc_id")
        if other.isEmpty():
            break
        open_ids = pinned(marks.join(other, "doc_id", "left_semi").select("doc_id", *key))
    placed = marks.join(settled, "doc_id", "left").withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
    sizes = pinned(placed.groupBy("keep_id").agg(F.count("*").alias("size")).where("size > 1"))
    return (with_groups(placed, sizes, "keep_id", "doc_id", "left")
            .select("doc_id", "keep_id", F.coalesce("size", F.lit(1)).alias("group_size"), (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


EXACT_DUPLICATES_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(coalesce(text, '')) as text_sha256
from documents
window same as (partition by coalesce(text, ''))
"""
