"""How the tokens of two tokenizers correspond, over a whole corpus.

Both token sequences of a text cover the same bytes. Where tokens of both end, the
text is cut into groups, and tokens that share bytes are linked. The corpus then
says how often each pair of ids is linked.

That is counted with an inverted index. Texts are numbered in blocks. For every id
pair and block, a compressed bitmap has the texts that hold the pair, and further
bitmaps, the multiplicity planes, have one binary digit each of how many more times
a text holds it. Counting bits gives the pair's texts and links: a few numbers per
block, which are added up, so a pair in all texts is never gathered in one place.
The pairs' totals then go back to the postings, and each block's postings return
scores to its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import bodies
from marquee.llm.token_ids import Encoder
from marquee.plans.workspace import new_run_dir

TEXTS = 1 << 13     # in a block at most
LINKS = 1 << 22     # after which a block is closed
BATCH_BYTES = 1 << 20
BITMAP = TEXTS // 8


class Aligner:
    """A byte-level and a piece tokenizer side by side; made on the driver, started in each task."""

    def __init__(self, byte_file: str, piece_file: str):
        self.encoder, self.data = Encoder(byte_file), Path(piece_file).read_bytes()
        self.right_ids = sentencepiece.SentencePieceProcessor(model_proto=self.data).get_piece_size()

    def start(self) -> None:
        self.encoder.start()
        self.left = self.encoder.words
        if self.left is None:
            raise ValueError("the first tokenizer isn't a byte-level one")
        self.right = sentencepiece.SentencePieceProcessor(model_proto=self.data)
        self.left_bytes = [self.left.decode_single_token_bytes(k) for k in range(self.left.n_vocab)]
        self.right_bytes = [self._piece_bytes(k) for k in range(self.right.get_piece_size())]
        self.left_sizes, self.right_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.left_bytes, self.right_bytes))
        self.left_signs = [np.array([f"{k}{end}" for k in range(len(self.left_bytes))], "S") for end in ",|"]
        self.right_signs = [np.array([f"{k}{end}" for k in range(len(self.right_bytes))], "S") for end in ",;"]

    def _piece_bytes(self, k: int) -> bytes:
        piece = self.right.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.right.is_byte(k) else piece.replace("\u2581", " ").encode()

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both sequences of ids; none if the text is null or empty or a sequence doesn't give its bytes back."""
        if text:
            data, left, right = b" " + text.encode(), self.left.encode_ordinary(" " + text), self.right.encode(text)
            if (b"".join(map(self.left_bytes.__getitem__, left)) == data
                    and b"".join(map(self.right_bytes.__getitem__, right)) == data):
                return left, right
        return [], []

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, dict[str, list]]:
        """The linked id pairs of some texts, as numbers, the text of each, and figures for every text."""
        found = [self.tokens(t) for t in texts]
        sizes = np.array([(len(a), len(b)) for a, b in found]).reshape(-1, 2)
        left, right = (np.fromiter((k for pair in found for k in pair[side]), np.int64, sizes[:, side].sum()) for side in (0, 1))
        left_ends, right_ends = np.cumsum(self.left_sizes[left]), np.cumsum(self.right_sizes[right])
        first = np.searchsorted(right_ends, left_ends - self.left_sizes[left], "right")
        last = np.searchsorted(right_ends, left_ends, "left")
        links = last - first + 1
        total = np.cumsum(links)
        partner = np.repeat(first - (total - links), links) + np.arange(links.sum())
        pairs = np.repeat(left, links) * self.right_ids + right[partner]
        left_closes = np.isin(left_ends, right_ends, assume_unique=True)
        right_closes = np.isin(right_ends, left_ends, assume_unique=True)

        # Groups are written one after the other, each with its tokens of the left side first.
        left_group, right_group = np.cumsum(left_closes) - left_closes, np.cumsum(right_closes) - right_closes
        left_until, right_until = np.cumsum(np.bincount(left_group)), np.cumsum(np.bincount(right_group))
        signs = np.empty(len(left) + len(right), f"S{max(t.itemsize for t in (*self.left_signs, *self.right_signs))}")
        signs[np.arange(len(left)) + np.r_[0, right_until][left_group]] = np.where(left_closes, self.left_signs[1][left], self.left_signs[0][left])
        signs[np.arange(len(right)) + left_until[right_group]] = np.where(right_closes, self.right_signs[1][right], self.right_signs[0][right])
        ends = np.cumsum(sizes.sum(axis=1))
        marks = [sha256(signs[end - n:end].tobytes().translate(None, b"\0")[:-1]).hexdigest() if n else ""
                 for end, n in zip(ends.tolist(), sizes.sum(axis=1).tolist())]

        def of_texts(values: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(values)][np.r_[0, np.cumsum(sizes[:, 0])]])

        n_links = of_texts(links)
        return pairs, np.repeat(np.arange(len(texts)), n_links), {
            "n_a": sizes[:, 0], "n_b": sizes[:, 1], "n_groups": of_texts(left_closes), "n_links": n_links, "groups_sha256": marks}


def bitmaps(texts: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Sets of ascending text numbers, each beginning at a start, as compressed bitmaps.

    A small set is a list of 16-bit numbers; from half the size of a bitmap on it is one.
    """
    counts = np.diff(np.r_[starts, len(texts)])
    dense = 2 * counts >= BITMAP
    offsets = np.r_[0, np.cumsum(np.where(dense, BITMAP, 2 * counts))]
    data = np.empty(offsets[-1], np.uint8)
    data[np.repeat(~dense, np.diff(offsets))] = texts[np.repeat(~dense, counts)].astype("<u2").view(np.uint8)
    for k in np.flatnonzero(dense):
        bits = np.zeros(TEXTS, bool)
        bits[texts[starts[k]:starts[k] + counts[k]]] = True
        data[offsets[k]:offsets[k + 1]] = np.packbits(bits)
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def members(bitmap: bytes) -> np.ndarray:
    """The text numbers of a compressed bitmap."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))) if len(bitmap) == BITMAP else np.frombuffer(bitmap, "<u2")


def postings(pairs: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """The different pairs of a block, and for each the bitmap of its texts followed by the multiplicity planes."""
    keys, times = np.unique(pairs * TEXTS + texts, return_counts=True)
    planes, more, depth = [np.arange(len(keys))], times - 1, 0
    while (more >> depth).any():
        planes.append(np.flatnonzero(more >> depth & 1))
        depth += 1
    # A pair has all planes up to its highest one; those without a text are empty.
    found, first = np.unique(keys // TEXTS, return_index=True)
    highest = np.maximum.reduceat(more, first) if len(first) else more
    n_planes = 1 + sum((highest >> k > 0).astype(int) for k in range(depth))
    begin = np.r_[0, np.cumsum(n_planes)]
    place = np.concatenate([begin[np.searchsorted(found, keys[at] // TEXTS)] + k for k, at in enumerate(planes)])
    order = np.argsort(place, kind="stable")
    listed = (keys % TEXTS)[np.concatenate(planes)[order]]
    sets = bitmaps(listed, np.searchsorted(place[order], np.arange(begin[-1])))
    return found, pa.ListArray.from_arrays(pa.array(begin, pa.int32()), sets)


def write_index(docs: DataFrame, aligner: Aligner, folder: str) -> DataFrame:
    """The inverted index and the texts' own figures, written to ``folder``.

    Rows with a ``pair`` are postings (block, pair, planes); the others are texts.
    """
    texts = bodies(docs)
    kind = texts.schema["doc_id"].dataType.simpleString()
    figures = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.start()
        block, held, pairs, numbers = TaskContext.get().partitionId() << 32, 0, [], []

        def closed() -> Iterator[pa.RecordBatch]:
            if any(map(len, pairs)):
                found, planes = postings(np.concatenate(pairs), np.concatenate(numbers))
                yield rows(len(found), pair=pa.array(found), planes=planes, block=pa.array(np.full(len(found), block)))

        def rows(n: int, **given) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([given[f.name].cast(f.type) if f.name in given else pa.nulls(n, f.type) for f in schema], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("block", pa.int64()), ("doc_id", batch.schema.field("doc_id").type), ("number", pa.int32()),
                                          *[(f, pa.int64()) for f in figures], ("groups_sha256", pa.string()), ("pair", pa.int64()),
                                          ("planes", pa.list_(pa.binary()))])
            ids, values, at = batch.column("doc_id"), batch.column("text").to_pylist(), 0
            while at < len(values):
                end, size = at, 0
                while end < len(values) and end - at < TEXTS - held and (end == at or size + len(values[end]) <= BATCH_BYTES):
                    size += len(values[end])
                    end += 1
                linked, text, row = aligner.align(values[at:end])
                yield rows(end - at, block=pa.array(np.full(end - at, block)), doc_id=ids[at:end], number=pa.array(np.arange(held, held + end - at)),
                           **{k: pa.array(v) for k, v in row.items()})
                pairs.append(linked)
                numbers.append(text + held)
                held, at = held + end - at, end
                if held == TEXTS or sum(map(len, pairs)) >= LINKS:
                    yield from closed()
                    block, held, pairs, numbers = block + 1, 0, [], []
        if held:
            yield from closed()

    texts.mapInArrow(run, f"block long, doc_id {kind}, number int, n_a long, n_b long, n_groups long, n_links long, "
                          "groups_sha256 string, pair long, planes array<binary>").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def pair_totals(index: DataFrame, right_ids: int) -> DataFrame:
    """(pair, texts, links, best) of every id pair; ``best`` if none of its right id's pairs has more links."""
    def bits(bitmap):
        return F.when(F.octet_length(bitmap) == BITMAP, F.bitmap_count(bitmap)).otherwise(F.octet_length(bitmap) / 2).cast("long")

    further = F.aggregate(F.reverse(F.slice("planes", F.lit(2), F.size("planes"))), F.lit(0).cast("long"), lambda total, p: 2 * total + bits(p))
    in_texts = bits(F.get("planes", F.lit(0)))
    totals = (index.where("pair is not null").select("pair", in_texts.alias("texts"), (in_texts + further).alias("links"))
              .groupBy("pair").agg(F.sum("texts").alias("texts"), F.sum("links").alias("links")))
    most = totals.groupBy((F.col("pair") % right_ids).alias("right")).agg(F.max("links").alias("most"))
    return (totals.withColumn("right", F.col("pair") % right_ids).join(most, "right")
            .select("pair", "texts", "links", (F.col("links") == F.col("most")).alias("best")))


def aligned_documents(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``n_a`` and ``n_b`` count tokens. ``n_best`` counts the links whose pair is the
    commonest of its right id in the corpus, ties included, and ``count_sum`` adds up
    the links that the corpus has of each linked pair. Null and empty texts have no
    tokens, nor have those that a tokenizer doesn't give back byte for byte. Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    index = write_index(docs, aligner, new_run_dir(docs.sparkSession, "token-pairs"))
    scored = index.where("pair is not null").select("block", "pair", "planes").join(pair_totals(index, aligner.right_ids), "pair")
    own = index.where("pair is null").select(F.col("block").alias("of"), "doc_id", "number", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    kind = own.schema["doc_id"].dataType.simpleString()

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        scores = np.zeros((2, TEXTS), np.int64)
        if found.num_rows:
            add_scores(scores, found)
        at = texts.column("number").to_numpy()
        return pa.table([*[texts.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")], pa.array(scores[1, at]),
                         pa.array(scores[0, at]), texts.column("groups_sha256")], names=names)

    def add_scores(scores: np.ndarray, found: pa.Table) -> None:
        planes, links, best = found.column("planes").combine_chunks(), found.column("links").to_numpy(), found.column("best").to_numpy()
        first, sets = planes.offsets.to_numpy(), planes.values
        sizes = np.diff(np.frombuffer(sets.buffers()[1], np.int32)[sets.offset:sets.offset + len(sets) + 1])
        pair = np.repeat(np.arange(len(links)), np.diff(first))
        weight = 1 << np.maximum(np.arange(len(sets)) - first[pair] - 1, 0)
        for k in np.flatnonzero(sizes == BITMAP):
            at = members(sets[k].as_py())
            scores[0, at] += weight[k] * links[pair[k]]
            scores[1, at] += weight[k] * best[pair[k]]
        sparse = sizes < BITMAP
        numbers = np.frombuffer(b"".join(sets.filter(pa.array(sparse)).to_pylist()), "<u2")
        of = np.repeat(np.flatnonzero(sparse), sizes[sparse] // 2)
        np.add.at(scores[0], numbers, weight[of] * links[pair[of]])
        np.add.at(scores[1], numbers, weight[of] * best[pair[of]])

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return own.groupBy("of").cogroup(scored.select("block", "planes", "links", "best").groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
