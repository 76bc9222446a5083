"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.workspace import checkpoint_root

BLOCK_BYTES = 1 << 20
GROUP_ROWS = 1 << 16


def bodies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the whole text, with null as the empty text.

    Further columns are left behind, so their names can't clash with results.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def pinned(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there on.

    The files outlive lost executors, and later steps don't repeat the work.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, which is pinned, marked for a broadcast join if it has no more than ``rows`` short rows."""
    return F.broadcast(df) if df.count() <= rows else df


def with_groups(rows: DataFrame, groups: DataFrame, key: str | list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined on ``key`` with their ``groups``, which are pinned and have the number of their rows as ``size``.

    One group may hold a third of all rows. Its rows are dealt by the hash of
    ``spread_by`` to one task for every ``GROUP_ROWS`` of them. Among as many rows
    there is at most one such group, so the list of these is short and is broadcast.
    """
    keys = [key] if isinstance(key, str) else key
    shares = F.ceil(F.col("size") / GROUP_ROWS).cast("int")
    large = groups.where(F.col("size") > GROUP_ROWS).select(*keys, shares.alias("_shares"))
    share = F.pmod(F.xxhash64(spread_by), F.coalesce("_shares", F.lit(1))).cast("int")
    return (rows.join(F.broadcast(large), keys, "left").withColumn("_share", share)
            .join(groups.withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1))), [*keys, "_share"], how)
            .drop("_share", "_shares"))


def has_own_ids(docs: DataFrame) -> bool:
    """Whether every row has an id of its own."""
    return docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty()


def numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, text, doc): a number for each row, rising with its id, and the row as it was.

    Rows that share an id, or have none, can be told apart by it.
    """
    return pinned(docs.orderBy("doc_id").select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct(
        *[F.col(f"`{c}`") for c in docs.columns]).alias("doc")))


def word_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words between ASCII white space, about ``size`` bytes of text at a time.

    No word is cut, so a text of any length is read in bounded memory.
    """
    if len(text) <= size:
        yield text.split()
        return
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[start:end].split()
        start = end


def hashed_sample(df: DataFrame, rows: int, id_col: str, by: str | None = None) -> DataFrame:
    """About ``rows`` rows (for each value of ``by``, if given), chosen by a hash of the id.

    The choice doesn't depend on order or partitions. ``by`` names the classes of
    a model, which are few.
    """
    unit = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / (1 << 30)
    if by is None:
        return df.where(unit < rows / max(df.count(), 1))
    shares = [x for k, n in df.groupBy(by).count().collect() for x in (F.lit(k), F.lit(rows / n))]
    return df.where(unit < F.try_element_at(F.create_map(*shares), F.col(by))) if shares else df
