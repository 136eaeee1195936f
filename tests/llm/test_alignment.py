"""Alignment of two tokenizers against dense matrices and a walk over all bytes, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadforge.llm import alignment
from leadforge.llm.alignment import Csr, align, product, token_links, transpose

TEXTS = [None, "", " ", "a", " a", "a ", "a  b", "\n", "x▁y", "<s> </s> <0x41> <|endoftext|> ok", "日本語のテキスト 漢字", "😀😀 é \x00\x01 z",
         "\t\ttab\r\n\r\n  z", "word " * 50, " 　 a", "A" * 300, "plain words stand here, and words again.", "plain words stand here, and words again."]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def dense(matrix: Csr) -> np.ndarray:
    out = np.zeros((len(matrix.starts) - 1, matrix.width), int)
    for row, (first, last) in enumerate(zip(matrix.starts[:-1], matrix.starts[1:])):
        out[row, matrix.columns[first:last]] = 1
    return out


def test_products_match_dense_matrices():
    draw = np.random.default_rng(4)
    for _ in range(50):
        shapes = draw.integers(1, 9, 3)
        sides = []
        for height, width in (shapes[:2], shapes[1:]):
            ones = draw.random((height, width)) < 0.4
            sides.append(Csr(np.r_[0, np.cumsum(ones.sum(1))], np.nonzero(ones)[1], int(width)))
        want = dense(sides[0]) @ dense(sides[1])
        rows, columns, values = product(*sides)
        assert np.array_equal(np.stack([rows, columns]), np.nonzero(want)) and np.array_equal(values, want[rows, columns])
        assert np.array_equal(dense(transpose(sides[0])), dense(sides[0]).T)


def spelled(folder: str, text: str) -> tuple[list[int], list[int], list[bytes], list[bytes]]:
    """Ids and bytes of both vocabularies, from the public libraries; none where the bytes differ."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the first vocabulary writes as themselves
    signs = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
    a_bytes = [bytes(signs[c] for c in first.id_to_token(i)) for i in a.ids]
    b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    same = b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode()
    return (a.ids, b, a_bytes, b_bytes) if text and same else ([], [], [], [])


def test_alignment_matches_a_walk_over_all_bytes(spark, folder):
    links, groups, sizes = {}, {}, {}
    for doc, text in enumerate(TEXTS):
        a, b, a_bytes, b_bytes = spelled(folder, text or "")
        ends = [dict(zip(np.cumsum([len(x) for x in side]).tolist(), range(len(side)))) for side in (a_bytes, b_bytes)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        links[doc] = [(a[ends[0][end]], b[ends[1][end]]) for end in shared]
        cuts = [(0, 0), *((ends[0][end] + 1, ends[1][end] + 1) for end in shared)]
        groups[doc] = ";".join(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}" for (i, j), (k, m) in zip(cuts, cuts[1:]))
        sizes[doc] = len(a), len(b)
    counts = Counter(link for found in links.values() for link in found)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'clash' as a", "1 as times")
    for row in align(df, folder).collect():
        found = links[row.doc_id]
        assert (row.n_a, row.n_b) == sizes[row.doc_id]
        assert row.n_groups == row.n_links == len(found)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in found)
        assert row.count_sum == sum(counts[link] for link in found)
        assert row.groups_sha256 == (hashlib.sha256(groups[row.doc_id].encode()).hexdigest() if found else "")
    assert align(df.limit(0), folder).collect() == []


@pytest.mark.parametrize("piece", [alignment.PIECE, 16])
def test_overlaps_match_token_spans(monkeypatch, folder, piece):
    monkeypatch.setattr(alignment, "PIECE", piece)
    pair = alignment.load(folder)
    for text in filter(None, TEXTS):
        a, b = pair.encode(text)
        if not len(a):
            continue
        a_ends, b_ends = np.cumsum(pair.a.sizes[a]), np.cumsum(pair.b_sizes[b])
        got = [x for part in alignment.overlaps(a_ends, b_ends) for x in zip(*(column.tolist() for column in part))]
        want = []
        for i, end in enumerate(a_ends.tolist()):
            for j, other in enumerate(b_ends.tolist()):
                common = min(end, other) - max(end - pair.a.sizes[a[i]], other - pair.b_sizes[b[j]])
                want += [(i, j, common)] if common > 0 else []
        assert got == want


def test_links_by_group_hold_all_links_by_bytes(spark, folder):
    df = spark.createDataFrame([(1, "unbelievable 漢字 tokenizers, indeed")], "doc_id long, text string")
    by_bytes, by_groups = ({(row.a_token, row.b_token): row.ends for row in token_links(df, folder, by).collect()} for by in ("bytes", "groups"))
    assert by_bytes.items() <= by_groups.items() and any(by_bytes.values())
