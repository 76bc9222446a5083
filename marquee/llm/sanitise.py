"""Personal data: what identifies people, and the words that give it away.

Addresses and numbers are found by their form. Words can reveal them too: if
nearly every text with a certain word also holds a certain person's number, the
word says whose text it is, wherever in the text the two stand. For all words of
texts with protected data, the corpus tells how many texts hold the word and how
many hold both. A word that names one value with at least ``CERTAINTY``, carries
at least ``BITS_GAINED`` bits about it and does so in ``SUPPORT`` different
passages around the value, or in as many different texts, is generalised
wherever it occurs. Only for ``SUPPORT`` do copies count once, so copies of one
text don't make its words suspicious, nor clear them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import bodies, has_own_ids, numbered, pinned, small

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "term")
SUPPORT = 3
CERTAINTY = 0.5
BITS_GAINED = 4.0
NEAR_CHARS = 80
BATCH_WORDS = 200_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its start, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\w{3,}")
SPAN = "struct<kind int, start int, end int>"


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            end = found.end()
        at = text.find("@", max(at + 1, end))


def protected(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all addresses and numbers, by kind and then by start."""
    spans = [(0, *s) for s in emails(text)]
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    spans.append((2, *m.span()))
        if "+" in text:
            spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for df in batches:
        spans = [protected(t) for t in df["text"]]
        yield pd.DataFrame({"doc_id": df["doc_id"], "found": [[t[a:b] for _, a, b in s] for t, s in zip(df["text"], spans)],
                            "spans": [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]})


def _text_mark(words: list[str]) -> int:
    """A number that differs between texts, but seldom between a text and its slightly edited copy.

    It is made of the two smallest hashes of three words in a row.
    """
    hashes = {crc32(" ".join(words[k:k + 3]).encode()) for k in range(max(1, len(words) - 2))}
    return crc32(repr(sorted(hashes)[:2]).encode())


def company(text: str, wanted: set[str]) -> Iterator[tuple[str | None, bool, int, list[str]]]:
    """(value, near, mark, words): the words in company of each wanted value.

    ``near`` rows have the words around one place of the value, and a mark of
    these words; the others have all words of the text outside the value, and
    the text's mark. A row without a value has all words of the text.
    """
    found = [(m.start(), m[0].lower()) for m in _WORD.finditer(text) if not m[0][0].isdigit()]
    starts, words = [at for at, _ in found], [word for _, word in found]
    counts, mark, places = Counter(words), _text_mark(words), defaultdict(list)
    for _, start, end in protected(text):
        if text[start:end] in wanted:
            places[text[start:end]].append((start, end))
    yield None, False, mark, list(counts)
    for value, spans in places.items():
        own = Counter()
        for start, end in spans:
            i, j = bisect_left(starts, start), bisect_left(starts, end)
            own.update(words[i:j])
            near = sorted({*words[bisect_left(starts, start - NEAR_CHARS):i], *words[j:bisect_right(starts, end + NEAR_CHARS)]})
            yield value, True, crc32(" ".join(near).encode()), near
        yield value, False, mark, [word for word, n in counts.items() if n > own[word]]


def _companies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, rows, held = ["value", "near", "mark", "words"], [], 0
    for df in batches:
        for text, wanted in zip(df["text"], df["wanted"]):
            for row in company(text, set(wanted)):
                rows.append(row)
                held += len(row[-1])
                if held > BATCH_WORDS:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=names)


def _words(texts: DataFrame) -> DataFrame:
    """(doc_id, word): each text's different words in small letters."""
    return texts.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{N}_]{3,}"), F.lit(0)))).alias("word"))


def revealing_words(texts: DataFrame, scanned: DataFrame) -> DataFrame:
    """The words that reveal a protected value, one row each."""
    n_texts = scanned.count()
    # A value in fewer places can't reach SUPPORT, and one in more texts can't reach BITS_GAINED.
    values = pinned(scanned.select("doc_id", F.explode("found").alias("value"))
                    .groupBy("doc_id", "value").agg(F.count("*").alias("places"))
                    .groupBy("value").agg(F.count("*").alias("with_value"), F.sum("places").alias("places"))
                    .where((F.col("places") >= SUPPORT) & (F.col("with_value") * 2 ** BITS_GAINED <= n_texts)).drop("places"))
    wanted = pinned(scanned.select("doc_id", F.explode(F.array_distinct("found")).alias("value")).join(small(values), "value")
                    .groupBy("doc_id").agg(F.collect_list("value").alias("wanted")))
    if wanted.isEmpty():
        return values.select(F.col("value").alias("word"))
    pairs = pinned(texts.join(small(wanted), "doc_id").dropDuplicates(["doc_id"]).select("text", "wanted")
                   .mapInPandas(_companies, "value string, near boolean, mark long, words array<string>")
                   .select("value", "near", "mark", F.explode("words").alias("word"))
                   .groupBy("word", "value", "near", "mark").agg(F.count("*").alias("n"))
                   .groupBy("word", "value").agg(F.sum(F.when(~F.col("near"), F.col("n"))).alias("both"),
                                                 F.count_if("near").alias("passages"), F.count_if(~F.col("near")).alias("texts"))
                   .where(F.col("value").isNull() | (F.greatest("passages", "texts") >= SUPPORT)))
    around = pairs.where("value is null").select("word", F.col("both").alias("around"))
    # A word in many texts with other values names none of them: it needn't be counted in all texts.
    together = pinned(pairs.where("value is not null").join(around, "word").where(F.col("both") >= CERTAINTY * F.col("around"))
                      .select("word", "value", "both"))
    suspects = pinned(together.select("word").distinct())
    if suspects.isEmpty():
        return suspects
    held = _words(texts).join(small(suspects), "word").distinct().groupBy("word").agg(F.count("*").alias("with_word"))
    certainty = F.col("both") / F.col("with_word")
    return pinned(together.join(held, "word").join(values, "value").where(certainty >= CERTAINTY)
                  .where(F.log2(certainty * n_texts / F.col("with_value")) >= BITS_GAINED).select("word").distinct())


def _places(texts: pd.Series, words: pd.Series) -> pd.Series:
    rows = []
    for text, wanted in zip(texts, words):
        wanted = set(wanted)
        rows.append([{"kind": len(BASE_KINDS), "start": m.start(), "end": m.end()}
                     for m in _WORD.finditer(text) if m[0].lower() in wanted])
    return pd.Series(rows)


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and spans, an array of (kind, start, end) by kind and start.

    ``kind`` counts in ``KINDS``; start and end are code points, the end left
    out. Null counts as empty and has no spans. Repeated rows count as one
    document; an empty table gives an empty result.
    """
    texts = bodies(docs)
    kind = texts.schema["doc_id"].dataType.simpleString()
    scanned = pinned(texts.mapInPandas(
        _scan, f"doc_id {kind}, found array<string>, spans array<{SPAN}>").dropDuplicates(["doc_id"]))
    revealing = revealing_words(texts, scanned)
    if revealing.isEmpty():
        return scanned.select("doc_id", "spans")
    held = pinned(_words(texts).join(small(revealing), "word").groupBy("doc_id").agg(F.collect_set("word").alias("held")))
    places = F.pandas_udf(_places, f"array<{SPAN}>")
    more = texts.join(small(held), "doc_id").select("doc_id", places("text", "held").alias("more")).dropDuplicates(["doc_id"])
    return (scanned.join(more, "doc_id", "left")
            .select("doc_id", F.concat("spans", F.coalesce("more", F.array().cast(f"array<{SPAN}>"))).alias("spans")))


def sanitised(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, and n_chars to match.

    Null texts stay null and further columns stay as they are. Each row's spans are
    its own, also where rows share an id or have none.
    """
    if not has_own_ids(docs):
        names = [F.col("text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns]
        return _with_length(_replaced(numbered(docs)).select(names))
    return _with_length(_replaced(docs))


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if there is such a column, set to the text's length."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def _replaced(docs: DataFrame) -> DataFrame:
    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        rows = []
        for text, found in zip(texts, spans):
            parts, at = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in found if s is not None):
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            rows.append("".join(parts) + text[at:])
        return pd.Series(rows)

    spans = personal_data(docs).where(F.size("spans") > 0)
    names = docs.columns
    both = docs.alias("d").join(spans.withColumnRenamed("doc_id", "span_id").alias("s"), F.col("d.doc_id") == F.col("span_id"), "left")
    text = F.when(F.col("s.spans").isNotNull() & F.col("d.text").isNotNull(),
                  replaced(F.coalesce("d.text", F.lit("")), F.coalesce("s.spans", F.array().cast(f"array<{SPAN}>")))).otherwise(F.col("d.text"))
    return both.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in names])
