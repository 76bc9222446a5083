"""Token ids of whole texts by a byte-level BPE tokenizer file.

Tokenizers of this kind split a text before every space that starts a word, so
the ids of a text are those of its words, end to end. Each word is encoded once
and looked up from then on. Texts for which this doesn't hold (runs of white
space, written-out special tokens) and tokenizers of other kinds are left to the
``tokenizers`` library, whose ids are the measure for all of them.
"""

from __future__ import annotations

import json
import re
from array import array
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_WORDS = 1 << 20


def _bytes_of_signs() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the rest as signs from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Encoder(dict):
    """Maps a word to the ids, as packed unsigned 32-bit integers, that it has after a space."""

    def __init__(self, file: str):
        super().__init__()
        self.definition = Path(file).read_text(encoding="utf-8")

    def __reduce__(self):
        return _restored, (type(self), self.definition)

    def start(self) -> None:
        """Build the parts that stay on one machine."""
        spec = json.loads(self.definition)
        self.library = Tokenizer.from_str(self.definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        vocabulary, merges = model.get("vocab", {}), model.get("merges", [])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        in_order = (model.get("type") == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True)
                    and not before.get("add_prefix_space") and not spec.get("normalizer")
                    and all(vocabulary[a + b] == 256 + k for k, (a, b) in enumerate(pairs)))
        self.words = None
        if in_order:
            of = _bytes_of_signs()
            ranks = {bytes(of[c] for c in t): k for t, k in vocabulary.items() if t not in self.special}
            self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.run = re.compile(r"\s (?:\s|\Z)")

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (",", ".") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self._encoded(word[-1])
        else:
            ids = self._encoded(" " + word)
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        return array("I", self.words.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text, without added special tokens."""
        if self.words is None or self.run.search(text) or any(s in text for s in self.special):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        return self._encoded(first) + b"".join(map(self.__getitem__, rest))


def _restored(kind: type, definition: str) -> Encoder:
    encoder = kind.__new__(kind)
    encoder.definition = definition
    return encoder
