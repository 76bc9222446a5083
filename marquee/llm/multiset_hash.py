"""Document fingerprints that add up: homomorphic hashes of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors. Order doesn't
matter, and a paragraph is put in or taken out by adding or subtracting its
vector. A fingerprint has two parts:

* sums of whole hashes, modulo a power of two, which tell equal documents from all others;
* ``LANES`` counters of hash bits over the paragraphs' pieces of up to ``PIECE``
  characters. Read as sums of +1 and -1 they keep inner products, so two
  fingerprints show how much of their documents is the same.

Everything is a built-in expression; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import bodies, let

LANES = 256
PIECE = 32
SUMS = 4

# While pieces are counted, a long holds four counters of 15 bits, enough for ``_PART`` pieces. The sums of the
# parts have 32 bits, two to a long: more than the pieces of the longest possible text.
_ONE, _PART = sum(1 << 15 * k for k in range(4)), (1 << 15) - 1
_SHIFTS = 15
_PACKED, _WORDS = -(-LANES // 4), LANES // 2


def _count(hashes: Column, by: int) -> Column:
    """How many hashes have each of four bits set, packed in one long."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.shiftrightunsigned(h, by).bitwiseAND(F.lit(_ONE)))


def _wide(packed: Column) -> Column:
    """Longs of four counters each as twice as many longs of two."""
    def two(x, by):
        low, high = (F.shiftrightunsigned(x, by + k).bitwiseAND(F.lit(_PART)) for k in (0, 15))
        return low + F.shiftleft(high, 32)

    return F.flatten(F.transform(packed, lambda x: F.array(two(x, 0), two(x, 30))))


def vector(text: Column) -> Column:
    """The fingerprint as an array of longs: ``SUMS`` sums, the number of pieces, and the packed counters."""
    paragraphs = F.split(text, "\n")
    pieces = F.regexp_extract_all(text, F.lit(f"[^\n]{{1,{PIECE}}}"), F.lit(0))

    def whole(seed):
        hashes = F.transform(paragraphs, lambda p: F.xxhash64(F.lit(seed), p))
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (
            total + F.shiftrightunsigned(h, 3)).bitwiseAND(F.lit((1 << 61) - 1)))

    def counted(seed):
        hashes = F.transform(pieces, lambda p: F.xxhash64(F.lit(seed), p))
        shifts = range(min(_SHIFTS, _PACKED - seed * _SHIFTS))

        def part(found):
            return _wide(F.array(*[_count(found, by) for by in shifts]))

        def parts(found):
            firsts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(_PART))
            return F.aggregate(F.transform(firsts, lambda at: let(F.slice(found, at, _PART), part)),
                               F.array_repeat(F.lit(0).cast("long"), 2 * len(shifts)),
                               lambda total, more: F.zip_with(total, more, lambda x, y: x + y))

        return let(hashes, parts)

    return F.concat(F.array(*[whole(k) for k in range(SUMS)], F.size(pieces).cast("long")),
                    *[counted(k) for k in range(-(-_PACKED // _SHIFTS))])


def text_of(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _signs(fingerprint: Column) -> Column:
    """Counters as sums of +1 and -1: twice the count less the number of pieces."""
    pieces = F.element_at(fingerprint, SUMS + 1)
    words = F.slice(fingerprint, SUMS + 2, _WORDS)
    lanes = F.flatten(F.transform(words, lambda w: F.array(w.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(w, 32))))
    return F.transform(lanes, lambda c: 2 * c - pieces)


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints' documents share, from 0 to 1; 1 if they are equal."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda so_far, v: so_far + v)

    def share(of: Column) -> Column:
        x, y = of["x"], of["y"]
        sizes = total(F.zip_with(x, y, lambda s, t: s * s + t * t))
        return 2 * total(F.zip_with(x, y, lambda s, t: s * t)) / F.greatest(sizes, F.lit(1))

    shared = let(F.struct(_signs(a).alias("x"), _signs(b).alias("y")), share).cast("double")
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(shared, F.lit(0.0)), F.lit(1.0)))


def with_next(rows: DataFrame, *columns: str) -> DataFrame:
    """Adds ``next_<column>`` from the row of the next smaller doc_id; the last row is followed by the first.

    Rows are dealt into ranges of ids, as many as there are shuffle partitions,
    and each range also gets a copy of the next one's first row.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.max("doc_id").alias("top"),
                     F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5], 10 * n).alias("cuts")).first()
    cuts = sorted({c for c in found["cuts"] or [] if c != found["top"]}, reverse=True)
    literal = F.array(*[F.lit(c) for c in cuts]).cast("array<long>")
    place = F.size(F.filter(literal, lambda c: c >= F.col("doc_id")))
    copy = F.when(F.col("doc_id") == found["top"], F.lit(len(cuts))).when(F.array_contains(literal, F.col("doc_id")), place - 1)
    dealt = rows.withColumn("at", F.explode(F.array_compact(F.array(
        F.struct(place.alias("range"), F.lit(0).alias("copy")),
        F.when(copy.isNotNull(), F.struct(copy.alias("range"), F.lit(1).alias("copy")))))))
    following = "over (partition by at.range order by at.copy, doc_id desc)"
    return (dealt.select("*", *[F.expr(f"lead({c}) {following}").alias(f"next_{c}") for c in columns])
            .where("at.copy = 0").drop("at"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, text, mark): every whole text with its fingerprint; null counts as empty.

    Repeated rows stay repeated; an empty table gives an empty one.
    """
    return bodies(docs).withColumn("mark", vector(F.col("text")))
