"""Packing tokenized documents into training sequences with hardly any padding.

A document's full windows become sequences of their own. What is left of the
documents is packed by length: all combinations of up to ``DEPTH`` length
classes that fill a window are enumerated, and non-negative least squares says
how often to repeat each so that together they use up the histogram of lengths.
The rounded repeats are laid out, and whatever they leave over is cut to fill
the gaps and then further windows, greedily.

Each task packs its own documents, ``GROUP`` at a time, and carries an
unfinished window on to the next group. There is no shuffle, no step that sees
all documents, and no more than one unfinished window for each partition; that
one is cut at powers of two, whose sequences need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marquee.llm.corpus import bodies
from marquee.llm.token_ids import Encoder

WINDOW = 1024
GROUP = 8192
GROUP_TOKENS = 1 << 22
CLASSES = 32
DEPTH = 4


def combinations(classes: int = CLASSES, depth: int = DEPTH) -> np.ndarray:
    """Every way to add up to ``classes`` with at most ``depth`` positive numbers, zeros at the end."""
    ways = (c for k in range(1, depth + 1) for c in combinations_with_replacement(range(1, classes + 1), k) if sum(c) == classes)
    return np.array([c + (0,) * (depth - len(c)) for c in ways])


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that brings ``a @ x`` closest to ``b``, with few entries above zero (active sets)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        if slope.max(initial=-np.inf) <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[slope.argmax()] = True
        while True:
            s = np.zeros_like(x)
            s[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (s <= 1e-12)
            if not low.any():
                break
            x += np.min(x[low] / np.maximum(x[low] - s[low], 1e-12)) * (s - x)
            active &= x > 1e-12
            x[~active] = 0
        x = s
    return x


def arrange(lengths: np.ndarray, window: int) -> list[np.ndarray]:
    """Items that fill windows nearly or wholly, as one array of item numbers for each repeated combination."""
    ways = combinations()
    classes = -(-lengths * CLASSES // window)
    have = np.bincount(classes, minlength=CLASSES + 1)
    uses = np.stack([(ways == k).sum(axis=1) for k in range(1, CLASSES + 1)])
    repeats = np.floor(non_negative_least_squares(uses.astype(float), have[1:].astype(float)) + 1e-6).astype(int)
    order, start, laid = np.argsort(classes, kind="stable"), np.cumsum(have) - have, []
    for way in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        need = uses[:, way]
        times = min(repeats[way], *(have[1:][need > 0] // need[need > 0]))
        columns = []
        for k in ways[way][ways[way] > 0]:
            columns.append(order[start[k]:start[k] + times])
            start[k] += times
            have[k] -= times
        if times:
            laid.append(np.stack(columns, axis=1))
    return laid


def cut(lengths: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
    """Items laid end to end and cut where a room ends: item, start in it, length, room, start in that."""
    ends, walls = np.cumsum(lengths), np.cumsum(room)
    at = np.unique(np.r_[0, ends, walls[walls < ends[-1]]]) if len(ends) else np.zeros(1, int)
    begin, size = at[:-1], np.diff(at)
    item, place = np.searchsorted(ends, begin, "right"), np.searchsorted(walls, begin, "right")
    return item, begin - (ends - lengths)[item], size, place, begin - (walls - room)[place]


class _Packer:
    """The documents of one partition on their way into sequences."""

    def __init__(self, window: int, first: int):
        self.window, self.next, self.items, self.rows = window, first, [], []

    def add(self, doc_id, ids: bytes) -> None:
        """``items`` are (document, ids, start in it, length, ids of the document) still to be placed."""
        total = len(ids) // 4
        whole = total // self.window * self.window
        for at in range(0, whole, self.window):
            self._place(doc_id, ids, at, self.window, total, self.next, 0)
            self.next += 1
        if total > whole:
            self.items.append((doc_id, ids[4 * whole:], whole, total - whole, total))

    def _place(self, doc_id, ids, start, length, total, sequence, offset, skip=None) -> None:
        skip = start if skip is None else skip
        self.rows.append((doc_id, start, length, ids[4 * skip:4 * (skip + length)], total, sequence, offset))

    def _put(self, item: int, skip: int, length: int, sequence: int, offset: int) -> None:
        doc_id, ids, start, _, total = self.items[item]
        self._place(doc_id, ids, start + skip, length, total, sequence, offset, skip)

    def pack(self, last: bool) -> None:
        if not self.items:
            return
        lengths = np.array([x[3] for x in self.items])
        full = [row for block in arrange(lengths, self.window) for row in block]
        gaps = np.array([self.window - lengths[row].sum() for row in full], int)
        rest = lengths.sum() - sum(lengths[row].sum() for row in full)
        while gaps.sum() > rest:  # too little is left over to fill the gaps: take the windows with the largest apart
            order = np.argsort(gaps, kind="stable")
            keep = order[:-max(1, int((gaps.sum() - rest) // self.window))]
            full, gaps = [full[k] for k in keep], gaps[keep]
            rest = lengths.sum() - sum(lengths[row].sum() for row in full)
        used = np.zeros(len(lengths), bool)
        for k, row in enumerate(full):
            offset = 0
            for item in row:
                self._put(item, 0, int(lengths[item]), self.next + k, offset)
                offset += int(lengths[item])
                used[item] = True
        free = np.flatnonzero(~used)
        more, over = divmod(int(rest - gaps.sum()), self.window)
        ends = [1 << k for k in reversed(range(over.bit_length())) if over >> k & 1] if last else [over] * (over > 0)
        room = np.r_[gaps, np.full(more, self.window), ends].astype(int)
        carried = []
        for item, skip, length, place, offset in zip(*(x.tolist() for x in cut(lengths[free], room))):
            item = free[item]
            if place >= len(full) + more and not last:
                doc_id, ids, start, _, total = self.items[item]
                carried.append((doc_id, ids[4 * skip:4 * (skip + length)], start + skip, length, total))
            else:
                before = self.window - int(gaps[place]) if place < len(full) else 0
                self._put(item, skip, length, self.next + place, before + offset)
        self.next += len(room)
        self.items = carried

    def flushed(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, encoder: Encoder, separator: int = 0, window: int = WINDOW) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    A document is its ids and one ``separator``; null and empty texts are the
    separator alone. ``ids`` are little-endian unsigned 32-bit integers, each in
    exactly one piece. ``start`` counts the document's ids before the piece and
    ``offset`` the sequence's. A sequence is full, or as long as a power of two.
    Repeated rows are packed as often as they occur; an empty table gives none.
    """
    end = int(separator).to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder.start()
        packer, waiting = _Packer(window, TaskContext.get().partitionId() << 33), 0
        for df in batches:
            for doc_id, text in zip(df["doc_id"], df["text"]):
                ids = encoder.encode(text) + end
                packer.add(doc_id, ids)
                waiting += len(ids) // 4
                if len(packer.items) >= GROUP or waiting >= GROUP_TOKENS:
                    packer.pack(last=False)
                    waiting = 0
                    yield packer.flushed()
        packer.pack(last=True)
        yield packer.flushed()

    texts = bodies(docs)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
