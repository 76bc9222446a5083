"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protocol buffer. Its pieces, scores and normaliser settings
are read from it and rebuilt as a ``tokenizers`` pipeline: the precompiled
character map, the mark that stands for a space, unigram scores or merges in
score order, and bytes for characters without a piece.

Where no piece goes on past the end of a word, a text's ids are those of its
words, and likewise for a comma or full stop that no piece joins to a letter.
New words are encoded in batches on all threads; each, less such a closing mark,
is also encoded by the ``sentencepiece`` library to compare the ids. The joined
ids of a text are not compared again.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from marquee.llm.corpus import bodies

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
MOST_WORDS = 1 << 17
LONGEST_WORD = 100


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield number, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a model file says."""

    pieces: list[tuple[str, float, int]]
    unigram: bool
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    trim: bool


def read_model(data: bytes) -> PieceModel:
    pieces, trainer, normaliser = [], {}, {}
    for number, value in fields(data):
        if number == 1:
            piece = dict(fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(fields(value))
        elif number == 3:
            normaliser = dict(fields(value))
    return PieceModel(pieces, trainer.get(3, 1) == 1, bool(trainer.get(35, 0)), normaliser.get(2, b""),
                      bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))


def build(model: PieceModel) -> Tokenizer:
    """The same tokenizer as a ``tokenizers`` pipeline."""
    unknown = next((k for k, p in enumerate(model.pieces) if p[2] == UNKNOWN), 0)
    if model.unigram:
        inner = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    else:
        ids = {p: k for k, (p, _, _) in enumerate(model.pieces)}
        joined = [(-s, k, p[:cut], p[cut:]) for k, (p, s, kind) in enumerate(model.pieces) if kind in (NORMAL, USER)
                  for cut in range(1, len(p)) if p[:cut] in ids and p[cut:] in ids]
        inner = models.BPE(ids, [(a, b) for *_, a, b in sorted(joined)], unk_token=model.pieces[unknown][0], fuse_unk=True,
                           byte_fallback=model.byte_fallback)
    built = Tokenizer(inner)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    steps += [normalizers.Prepend(MARK)] if model.dummy_prefix else []
    built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    built.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
                                      + [decoders.Strip(" ", 1, 0)] * model.dummy_prefix)
    return built


class PieceCodec:
    """Encodes and decodes whole texts; made on the driver and started once in each worker process."""

    def __init__(self, file: str):
        self.data = Path(file).read_bytes()

    def __getstate__(self) -> dict:
        return {"data": self.data}

    def start(self) -> None:
        if hasattr(self, "library"):
            return
        self.model = read_model(self.data)
        self.library = build(self.model)
        self.measure = sentencepiece.SentencePieceProcessor(model_proto=self.data)
        self.by_word = (self.model.dummy_prefix and not self.model.trim and not self.model.charsmap
                        and not any(MARK in p.lstrip(MARK) for p, _, _ in self.model.pieces))
        self.run = re.compile(f"  |^ | $|{MARK}")
        ids = {p: k for k, (p, _, kind) in enumerate(self.model.pieces) if kind == NORMAL}
        self.closing = {c: struct.pack("<I", ids[c]) for c in ",." if self.by_word and c in ids
                        and not any(re.search(rf"[^\W\d_]\{c}", p) for p, _, _ in self.model.pieces)}
        self.words: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.bytes_of = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else p.replace(MARK, " ").encode()
                         for p, _, kind in self.model.pieces]

    def _learn(self, new: set[str]) -> None:
        """Encode texts in one batch and compare with the measure."""
        closed = [w for w in new if w[-1:] in self.closing and w[-2:-1].isalpha()]
        texts = sorted(new.difference(closed).union(w[:-1] for w in closed).difference(self.words))
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        for text, ours, theirs in zip(texts, found, self.measure.encode(texts, num_threads=1)):
            ids = ours.ids
            self.words[text] = array("I", ids).tobytes()
            if ids != theirs:
                self.differing.add(text)
        for word in closed:
            self.words[word] = self.words[word[:-1]] + self.closing[word[-1]]
            if word[:-1] in self.differing:
                self.differing.add(word)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        """Each text's ids, as packed unsigned 32-bit integers, and whether all agree with the measure."""
        parts = [t.split(" ") if self.by_word and not self.run.search(t) and t else [t] for t in texts]
        every = set().union(*parts)
        new = every.difference(self.words)
        if len(self.words) + len(new) > MOST_WORDS:
            self.words.clear()
            new = every
        self._learn(new)
        rows = [(b"".join(map(self.words.__getitem__, p)), not self.differing or self.differing.isdisjoint(p)) for p in parts]
        for word in new:
            if len(word) > LONGEST_WORD:
                self.words.pop(word, None)
                self.words.pop(word[:-1], None)
        return rows

    def decode(self, ids: bytes) -> str:
        """The text of packed ids."""
        text = b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


def encode_documents(docs: DataFrame, codec: PieceCodec, batch: int = 256) -> DataFrame:
    """One row per document: doc_id, ids, n_ids, same_ids and round_trip.

    ``ids`` are little-endian unsigned 32-bit integers. ``same_ids`` is a check of
    words: whether the ids of each, without a closing comma or full stop, agree
    with the ``sentencepiece`` library's. ``round_trip`` tells whether the ids
    decode to the text again. Null counts as empty, which has no ids. Repeated
    rows stay repeated; an empty table gives an empty one.
    """
    # A worker process keeps a broadcast value from task to task, and with it the tokenizers and the known words.
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = shared.value
        codec.start()
        for df in batches:
            for k in range(0, len(df), batch):
                part = df.iloc[k:k + batch]
                found = codec.encode(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [i for i, _ in found], "n_ids": [len(i) // 4 for i, _ in found],
                                    "same_ids": [same for _, same in found],
                                    "round_trip": [codec.decode(i) == t for t, (i, _) in zip(part["text"], found)]})

    texts = bodies(docs)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(run, f"doc_id {kind}, ids binary, n_ids long, same_ids boolean, round_trip boolean")
