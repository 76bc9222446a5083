"""The corpus operators applied to a folder of raw tables.

Each job takes ``(spark, folder)``, reads whole tables and returns a digest of
the operator's output, one row for each document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (exact_dedup, language_id, line_dedup, merkle, multiset_hash, packing, quality, sanitise, secret_scan,
                         sentence_pieces, simhash, token_pairs, url_filter)
from marquee.llm.token_ids import Encoder

# Host, start of the path, and decision; org/ stands for all hosts under org.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(n: int) -> Column:
    """Deals documents into ``n`` parts for holding some out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _counts_of_kinds(names: tuple[str, ...]) -> list[Column]:
    """How many of a row's spans are of each kind."""
    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return [count(k).alias(f"n_{name}") for k, name in enumerate(names)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs, held = _table(spark, folder, "documents"), _remainder(3) == 1
    model = language_id.fit(docs.where(~held))
    return language_id.identify(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last third comes from the next document."""
    rows = multiset_hash.with_next(multiset_hash.fingerprints(_table(spark, folder, "documents")), "text", "mark")
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    rows = (rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "mark", "next_mark", edited.alias("edited"))
            .withColumn("edited_mark", multiset_hash.vector(F.col("edited"))))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       multiset_hash.text_of(F.col("mark")).alias("fingerprint"),
                       multiset_hash.text_of(F.col("edited_mark")).alias("edited_fingerprint"),
                       multiset_hash.likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
                       multiset_hash.likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return line_dedup.remove_repeated_passages(_table(spark, folder, "documents"))


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Length and checksum of every document's SentencePiece ids, and whether they hold up."""
    codec = sentence_pieces.PieceCodec(tokenizer_file("piece_bpe_32k.model"))
    return (sentence_pieces.encode_documents(_table(spark, folder, "documents"), codec)
            .select("doc_id", "n_ids", F.crc32("ids").alias("ids_crc32"), "same_ids", "round_trip"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of three-word shingles, linked at two differing bits or fewer."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, limit=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from four fifths of the labelled ones."""
    docs, held = _table(spark, folder, "documents"), _remainder(5) == 0
    labels = _table(spark, folder, "labels").where(~held).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs.drop("label").join(labels, "doc_id"))
    return quality.score_quality(docs, model, threshold=0.3).select("doc_id", held.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1024."""
    pieces = packing.pack(_table(spark, folder, "documents"), Encoder(tokenizer_file("byte_bpe_50k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    pages = _table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, url_filter.page_links(pages), rules)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    names = F.array(*[F.lit(k) for k in sanitise.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    found = sanitise.personal_data(_table(spark, folder, "documents"))
    counts = _counts_of_kinds(sanitise.BASE_KINDS)
    base = F.filter("spans", lambda s: s["kind"] < len(sanitise.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of passwords, keys and tokens in every document."""
    names = F.array(*[F.lit(k) for k in secret_scan.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    counts = _counts_of_kinds(secret_scan.BASE_KINDS)
    base = F.filter("spans", lambda s: s["kind"] < len(secret_scan.BASE_KINDS))
    return secret_scan.secrets(_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, and which of them it shows to be changed.

    For the check, every third document's capitals are turned into small letters.
    """
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    small_letters = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.coalesce(_remainder(3) == 0, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "lang", merkle.leaf(*map(F.col, columns)).alias("leaf"), F.when(
        changed, merkle.leaf(*[small_letters if c == "text" else F.col(c) for c in columns])).alias("given"))
    proofs = merkle.manifest(docs.withColumn("given", F.coalesce("given", "leaf")), tree="lang", order="doc_id")
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens of a byte-level tokenizer correspond to SentencePiece's."""
    aligner = token_pairs.Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return token_pairs.aligned_documents(_table(spark, folder, "documents"), aligner)
