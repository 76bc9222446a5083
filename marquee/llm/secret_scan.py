"""Passwords, keys and tokens in texts: those of known forms, and strings that look drawn at random.

Three forms are found as they are written. Beyond them, every long string with
both letters and digits is put to a battery of tests. Its encoding (hexadecimal,
base32, base64) is inferred from its characters, and each test asks how much more
random it looks than a written name of the same length would:

* chi-squared: do the characters of the alphabet occur evenly?
* runs: how often do capitals, small letters, digits and signs take turns?
* serial correlation: does a character tell the next one?

Together they bound the chance that a written name looks like this. A corpus holds
many long names, so the limit isn't fixed: for each encoding and doubling of
length, it is set so that at most ``FALSE_SHARE`` of the strings reported are
expected to be ordinary ones (Benjamini and Hochberg). Short strings carry little
evidence and are reported only if few of their length are ordinary.

Everything is a built-in expression; no row leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.corpus import bodies, let, pinned

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
STRING = "[A-Za-z0-9+/_-]{20,}"
LEAST_SECRET = 6
FALSE_SHARE = 0.01

# Written names repeat characters at least twice as often as chance does, and as often as English words.
WORD_COINCIDENCE = 1 / 15
# Their neighbours correlate, and change from one kind of character to another half as often as by chance.
NAME_CORRELATION = 0.5

CAPITALS, SMALL, DIGITS, SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "+/-_"


@dataclass(frozen=True)
class Encoding:
    """An alphabet, the strings it is inferred from, and the sizes of its kinds of characters."""

    form: str
    alphabet: str
    size: int
    kinds: tuple[int, ...]

    @property
    def turns(self) -> float:
        """How often neighbours are of different kinds if characters are drawn at random."""
        return 1 - sum(k * k for k in self.kinds) / self.size ** 2


# The first that fits counts. Both pairs of base64's last two signs are known, so its alphabet has four.
ENCODINGS = (Encoding("^(?:[0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef" + "ABCDEF", 16, (10, 6)),
             Encoding("^[A-Z2-7]+$", CAPITALS + "234567", 32, (26, 6)),
             Encoding("", CAPITALS + SMALL + DIGITS + SIGNS, 64, (26, 26, 10, 2)))

STEPS = 10  # into which each unit of evidence is divided
MOST_EVIDENCE = 1000
PLACES = "array<struct<start int, end int, value string>>"


def places(text: Column, pattern: str) -> Column:
    """(start, end, value) of every match, in code points, the end left out."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda before, value: F.struct(F.length(before).alias("before"), value.alias("value")))

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + part["before"]
        end = start + F.length(part["value"])
        one = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["value"].isNull(), so_far).otherwise(
            F.struct(end.alias("at"), F.concat(so_far["found"], F.array(one)).alias("found")))

    none = F.array().cast(PLACES)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def evenness(value: Column, encoding: Encoding) -> Column:
    """The chi-squared test, in standard deviations above a written name.

    Its statistic grows with the sum of squared counts alone, so that is compared.
    """
    n = F.length(value)
    squares = _total(F.transform(F.array_distinct(F.split(value, "")), lambda sign: F.pow(
        n - F.length(F.replace(value, sign, F.lit(""))), F.lit(2))))
    equal_pairs = n * (n - 1.0) * max(2 / encoding.size, WORD_COINCIDENCE)
    return (equal_pairs + n - squares) / F.sqrt(2 * equal_pairs)


def turning(value: Column, encoding: Encoding) -> Column:
    """The runs test: changes between kinds of characters, in standard deviations above a written name."""
    kinds = F.translate(value, CAPITALS + SMALL + DIGITS + SIGNS, "A" * 26 + "a" * 26 + "0" * 10 + "-" * 4)
    neighbours, share = F.length(value) - 1, encoding.turns / 2
    changes = F.length(F.regexp_replace(kinds, r"(.)\1*+", "$1")) - 1
    return (changes - neighbours * share) / F.sqrt(neighbours * share * (1 - share))


def wandering(value: Column, encoding: Encoding) -> Column:
    """The serial-correlation test, in standard deviations below a written name."""
    n = F.length(value)

    def correlation(x: Column) -> Column:
        level = F.pow(_total(x), F.lit(2)) / n
        following = F.zip_with(F.slice(x, F.lit(1), n - 1), F.slice(x, F.lit(2), n - 1), lambda a, b: a * b)
        return F.coalesce(F.try_divide(_total(following) - level * (n - 1) / n, _total(F.transform(x, lambda v: v * v)) - level), F.lit(1.0))

    numbers = F.transform(F.split(value, ""), lambda sign: F.instr(F.lit(encoding.alphabet), sign).cast("double"))
    return (NAME_CORRELATION - let(numbers, correlation)) * F.sqrt(n)


def evidence(value: Column, encoding: Encoding) -> Column:
    """``STEPS`` times the negative logarithm of the chance that a written name looks as random, rounded down."""
    # Turns and correlation rise and fall together, so they count as one test taken twice.
    together = (evenness(value, encoding) + turning(value, encoding) + wandering(value, encoding)) / 5 ** 0.5
    bound = F.pow(F.greatest(together, F.lit(0.0)), F.lit(2)) / 2
    return F.least(F.floor(bound * STEPS), F.lit(MOST_EVIDENCE)).cast("int")


def _candidates(text: Column) -> Column:
    """Long strings of letters and digits with their class (encoding and doubling of length) and evidence."""
    strings = F.filter(places(text, STRING), lambda p: p["value"].rlike("[0-9]") & p["value"].rlike("[A-Za-z]"))

    def judged(p: Column) -> Column:
        doublings = F.floor(F.log2(F.length(p["value"])))
        found = None
        for number, encoding in enumerate(ENCODINGS):
            value = F.struct((number * 32 + doublings).cast("int").alias("class"), evidence(p["value"], encoding).alias("evidence"))
            fits = p["value"].rlike(encoding.form)
            found = F.when(fits, value) if found is None else found.when(fits, value)
        return let(found, lambda f: F.struct(F.lit(len(BASE_KINDS)).alias("kind"), p["start"].alias("start"), p["end"].alias("end"),
                                             f["class"].alias("class"), f["evidence"].alias("evidence"), F.xxhash64(p["value"]).alias("mark")))

    return F.transform(strings, judged)


def _limits(candidates: DataFrame) -> dict[int, int]:
    """The least evidence needed in each class; a class without discoveries is left out.

    Different strings are counted, so copies of a document don't move a limit. The
    counts by class and evidence are few, whatever the size of the corpus.
    """
    counts = (candidates.groupBy("class", "evidence", "mark").count().groupBy("class", "evidence").agg(F.count("*").alias("n")))
    stronger = Window.partitionBy("class").orderBy(F.desc("evidence"))
    ranked = counts.select("class", "evidence", F.sum("n").over(stronger).alias("reported"), F.sum("n").over(Window.partitionBy("class")).alias("all"))
    expected = F.exp(-F.col("evidence") / STEPS) * F.col("all")
    return {r["class"]: r["least"] for r in ranked.where(expected <= FALSE_SHARE * F.col("reported"))
            .groupBy("class").agg(F.min("evidence").alias("least")).collect()}


def secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and spans, an array of (kind, start, end) by start and then kind.

    ``kind`` counts in ``KINDS``; start and end are code points, the end left out.
    A random string that overlaps a span of a known form isn't reported again.
    Null counts as empty and has no spans. Repeated rows stay repeated; an empty
    table gives an empty result.
    """
    def base(kind: int, found: Column) -> Column:
        return F.transform(found, lambda p: F.struct(F.lit(kind).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))

    def scan(text: Column) -> Column:
        assigned = base(0, F.filter(places(text, ASSIGN), lambda p: F.length(F.regexp_extract(p["value"], ASSIGN, 1)) >= LEAST_SECRET))
        # Access keys and hexadecimal strings are long strings too, so texts without any are passed over.
        known = F.when(text.rlike(STRING), F.concat(assigned, base(1, places(text, ACCESS)), base(2, places(text, HEX)))).otherwise(assigned)
        return let(F.struct(known.alias("known"), _candidates(text).alias("strings")), lambda both: F.struct(both["known"].alias("known"), F.filter(
            both["strings"], lambda s: ~F.exists(both["known"], lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))).alias("strings")))

    scanned = pinned(bodies(docs).select("doc_id", scan(F.col("text")).alias("found"))).select("doc_id", "found.*")
    limits = _limits(scanned.select(F.explode("strings").alias("s")).select("s.*"))
    least = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]).cast("map<int, int>")
    random = F.transform(F.filter("strings", lambda s: s["evidence"] >= F.try_element_at(least, s["class"])),
                         lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def before(a: Column, b: Column) -> Column:
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])

    return scanned.select("doc_id", F.array_sort(F.concat("known", random), before).alias("spans"))
