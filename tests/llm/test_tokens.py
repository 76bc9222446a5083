import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm import packing, sentence_pieces, token_pairs
from marquee.llm.token_ids import Encoder
from tests.llm.test_duplicates import table, words

TEXTS = [None, "", " ", "a  b", "a   b\n\n c", "<|endoftext|> hi", "é, ça. 12 3a'll", "x y　z ", "▁a <s>", "\x00☃ 中文。",
         words(1, 30), *[words(k, 20 * k) for k in range(2, 40)], words(3, 9000), words(1, 30)]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_packed_pieces_hold_every_id_once(spark, files):
    file = f"{files}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    rows = packing.pack(table(spark, TEXTS).repartition(2), Encoder(file)).collect()
    documents, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = documents.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.length == len(r.ids) // 4 > 0
        ids += np.frombuffer(r.ids, "<u4").tolist()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and r.doc_tokens == len(documents[r.doc_id])
        sequences[r.sequence_id] = r.offset + r.length
    assert documents == {k: library.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(TEXTS)}
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack(table(spark, []), Encoder(file)).count() == 0


def test_least_squares_finds_planted_repeats():
    a = np.random.default_rng(1).integers(0, 3, (8, 20)).astype(float)
    x = np.zeros(20)
    x[[3, 11]] = 5, 2
    found = packing.non_negative_least_squares(a, a @ x)
    assert (found >= 0).all() and np.allclose(a @ found, a @ x)


def test_sentence_pieces_match_the_library_and_decode(spark, files):
    codec = sentence_pieces.PieceCodec(f"{files}/piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=f"{files}/piece_bpe_32k.model")
    rows = {r.doc_id: r for r in sentence_pieces.encode_documents(table(spark, TEXTS), codec).collect()}
    assert {k: np.frombuffer(r.ids, "<u4").tolist() for k, r in rows.items()} == {k: library.encode(t or "") for k, t in enumerate(TEXTS)}
    assert all(r.same_ids for r in rows.values())
    assert [k for k, r in rows.items() if not r.round_trip] == [k for k, t in enumerate(TEXTS) if t and "▁" in t]


def test_unigram_models_are_rebuilt():
    pieces = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("▁ab", -1.0, 1), ("a", -4.0, 1), ("b", -4.0, 1), ("ba", -2.0, 1)]
    model = sentence_pieces.PieceModel(pieces, True, False, b"", True, True)
    built = sentence_pieces.build(model)
    assert built.encode(" ab   ba ").tokens == ["▁ab", "▁", "ba"] and built.decode(built.encode("ab ba").ids) == "ab ba"


def test_links_and_their_counts_match_a_plain_walk(spark, files):
    aligner = token_pairs.Aligner(f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    rows = token_pairs.aligned_documents(table(spark, TEXTS).repartition(3), aligner).collect()
    library = Tokenizer.from_file(f"{files}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{files}/piece_bpe_32k.model")
    aligner.start()
    texts, counts = {}, Counter()
    for k, text in enumerate(TEXTS):
        a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if b"".join(aligner.right_bytes[x] for x in b) != (b" " + text.encode() if text else b""):
            a = b = []
        a_ends, b_ends = (list(accumulate(len(of[x]) for x in ids)) for of, ids in ((aligner.left_bytes, a), (aligner.right_bytes, b)))
        links = [(x, y) for x, s, e in zip(a, [0, *a_ends], a_ends) for y, t, f in zip(b, [0, *b_ends], b_ends) if s < f and t < e] if len(a) < 5000 else None
        if links is None:  # too long for comparing all tokens with each other
            links = walk(a, a_ends, b, b_ends)
        cuts = [0, *sorted({*a_ends} & {*b_ends})]
        groups = ";".join("|".join(",".join(str(x) for x, e in zip(ids, ends) if low < e <= high) for ids, ends in ((a, a_ends), (b, b_ends)))
                          for low, high in zip(cuts, cuts[1:])) if len(a) < 5000 else None
        texts[k] = (len(a), len(b), len(cuts) - 1, links, groups)
        counts.update(links)
    most = {y: max(n for (_, z), n in counts.items() if z == y) for y in {y for _, y in counts}}
    assert len(rows) == len(TEXTS)
    for r in rows:
        n_a, n_b, n_groups, links, groups = texts[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, n_groups, len(links))
        assert r.count_sum == sum(counts[x] for x in links) and r.n_best == sum(counts[x] == most[x[1]] for x in links)
        assert groups is None or r.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")
    assert token_pairs.aligned_documents(table(spark, []), aligner).count() == 0
    assert [tuple(r)[1:] for r in token_pairs.aligned_documents(table(spark, [None, ""]), aligner).collect()] == [(0,) * 6 + ("",)] * 2


def walk(a, a_ends, b, b_ends):
    links, i, j = [], 0, 0
    while i < len(a):
        links.append((a[i], b[j]))
        i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
    return links


def test_bitmaps_hold_sparse_and_dense_sets():
    rng = np.random.default_rng(2)
    sets = [np.sort(rng.choice(token_pairs.TEXTS, n, replace=False)) for n in (1, 511, 512, 513, 8192, 3)]
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    packed = token_pairs.bitmaps(np.concatenate(sets), starts).to_pylist()
    assert [token_pairs.members(p).tolist() for p in packed] == [s.tolist() for s in sets]
