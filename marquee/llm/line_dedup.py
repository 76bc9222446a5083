"""Passages of several lines that stand elsewhere in the corpus, found by content-defined chunks.

A rolling hash over the hashes of two lines in a row marks about every fourth pair.
From every line one chunk runs forward to the end of the next marked pair, and one
back to the start of the previous one. A chunk has ``LEAST_BYTES`` or more, and ends
without a mark once it has ``MOST_BYTES``. Marks depend on the lines inside a chunk
alone, so equal passages have equal chunks wherever they stand, and these reach from
the passage's first line to its last.

Each chunk is matched with its first copy in the corpus (smallest id, then line).
Neighbouring matches with the same text grow together to one passage, which goes if
its bytes equal those of the earlier text. A passage of ``MOST_BYTES`` or more is
always found whole, a single line too; a shorter one of several lines if it holds a
marked pair. Size is measured in bytes, so scripts without spaces count as well.

Everything is a DataFrame operation. The earlier text is repeated for every ``SHARE``
copies, so that one passage in a third of all texts doesn't end in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.corpus import bodies, let, pinned

LEAST_BYTES = 80
MOST_BYTES = 200
FEW_LINES = 8
SHARE = 512


def chunks(text: Column) -> Column:
    """The chunks from and up to each line, as structs of ``start``, ``n`` (lines) and ``hash``."""
    return let(F.split(text, "\n"), lambda parts: let(F.transform(parts, lambda line: F.xxhash64(line)), lambda hashes: let(
        F.transform(parts, lambda line, i: F.struct(
            F.least(F.octet_length(line) + 1, F.lit(MOST_BYTES)).alias("size"),
            F.coalesce(_marked(F.get(hashes, i), F.get(hashes, i + 1)), F.lit(False)).alias("mark"))),
        lambda lines: _chunks(hashes, lines))))


def _marked(line: Column, following: Column) -> Column:
    """Whether the rolling hash marks two lines in a row."""
    return F.shiftleft(line, 1).bitwiseXOR(following).bitwiseAND(F.lit(6)) == 0


def _chunks(hashes: Column, lines: Column) -> Column:
    def chunk(start, n):
        return F.struct(start.alias("start"), n.alias("n"), F.xxhash64(F.slice(hashes, start + 1, n)).alias("hash"))

    def forward(i):
        return let(_reach(lambda n: F.slice(lines, i + 1, F.lit(n)), False), lambda n: F.when(n > 0, chunk(i, n)))

    def back(i):
        def before(n):
            first = F.greatest(i - n + 1, F.lit(0))
            return F.reverse(F.slice(lines, first + 1, i - first + 1))

        return let(_reach(before, True), lambda n: F.when(n > 0, chunk(i - n + 1, n)))

    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    return F.array_distinct(F.array_compact(F.concat(F.transform(numbers, forward), F.transform(numbers, back))))


def _reach(lines_of, back: bool) -> Column:
    """How many lines the chunk takes, or 0 if the text ends before the chunk does.

    ``lines_of(n)`` gives the next n lines. Most chunks are short, so few are tried first.
    """
    def fold(lines):
        none = F.struct(F.lit(0).alias("size"), F.lit(0).alias("n"), F.lit(False).alias("mark"), F.lit(False).alias("done"))

        def add(so_far, line):
            size, pair = so_far["size"] + line["size"], line["mark"] if back else so_far["mark"]
            done = (size >= MOST_BYTES) | ((size >= LEAST_BYTES) & (so_far["n"] > 0) & pair)
            return F.when(so_far["done"], so_far).otherwise(F.struct(
                size.alias("size"), (so_far["n"] + 1).alias("n"), line["mark"].alias("mark"), done.alias("done")))

        return F.aggregate(lines, none, add, lambda end: F.when(end["done"], end["n"]).otherwise(0))

    return let(fold(lines_of(FEW_LINES)), lambda n: F.when(n > 0, n).otherwise(fold(lines_of(MOST_BYTES))))


def matches(texts: DataFrame) -> DataFrame:
    """(doc_id, start, n, other, begin, shares): runs of lines whose chunks stand earlier, from line ``begin`` of text ``other``.

    ``shares`` says over how many tasks the comparison with that text is spread.
    """
    marks = pinned(texts.where("doc_id is not null").select("doc_id", F.explode(chunks(F.col("text"))).alias("c")).select("doc_id", "c.*"))
    first = (marks.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies"))
             .where("copies > 1"))
    # A chunk that overlaps its first copy in the same text is no copy of it.
    found = (marks.join(first, "hash").where("first.doc_id <> doc_id or start >= first.start + n")
             .select("doc_id", "start", (F.col("start") + F.col("n")).alias("end"), F.col("first.doc_id").alias("other"),
                     (F.col("start") - F.col("first.start")).alias("shift"), F.ceil(F.col("copies") / SHARE).cast("int").alias("shares"))
             .repartition("doc_id"))
    # Chunks with the same shift against the same text belong together if they touch.
    along = Window.partitionBy("doc_id", "other", "shift").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("fresh", F.when(F.col("start") <= reached, 0).otherwise(1))
            .withColumn("run", F.sum("fresh").over(along))
            .groupBy("doc_id", "other", "shift", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("shares").alias("shares"))
            .select("doc_id", "start", (F.col("end") - F.col("start")).alias("n"), "other",
                    (F.col("start") - F.col("shift")).alias("begin"), "shares"))


def _passages(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (doc_id, start, n and more) with the passage there and ``version``, the hash of the whole text."""
    more = [c for c in places.columns if c != "doc_id"]
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct(*more)).alias("wanted"))
    found = let(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda w: F.struct(
        w.alias("w"), F.array_join(F.slice(lines, w["start"] + 1, w["n"]), "\n").alias("passage"))))
    return (texts.join(wanted, "doc_id").select("doc_id", F.xxhash64("text").alias("version"), F.explode(found).alias("x"))
            .select("doc_id", "version", "x.w.*", "x.passage"))


def repeated_passages(texts: DataFrame) -> DataFrame:
    """(doc_id, version, start, n) of every passage that stands earlier, byte for byte."""
    runs = pinned(matches(texts))
    earlier = (_passages(texts, runs.select(F.col("other").alias("doc_id"), F.col("begin").alias("start"), "n", "shares").distinct())
               .select(F.col("doc_id").alias("other"), F.col("start").alias("begin"), "n", "shares", F.col("passage").alias("earlier"),
                       F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")))
    copies = _passages(texts, runs).withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), "shares").cast("int"))
    return (copies.join(earlier, ["other", "begin", "n", "shares", "share"]).where("passage = earlier")
            .select("doc_id", "version", "start", "n"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text without repeated passages, and removed, the number of lines taken out.

    Null counts as empty. A text that consists of repeated passages alone becomes
    empty. Rows that share an id count as one document: they don't lose what only
    the other has, and equal ones keep the same passages. Rows without an id stay whole.
    """
    texts = bodies(docs)
    gone = (repeated_passages(texts).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n")).alias("p"))
            .select("doc_id", "version", F.array_distinct(F.flatten(F.transform("p", lambda p: F.sequence(
                p["start"], p["start"] + p["n"] - 1)))).alias("gone")))
    left = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: F.get(lines, i)), "\n"))
    return texts.withColumn("version", F.xxhash64("text")).join(gone, ["doc_id", "version"], "left").select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("removed"))
