"""Winnowing against its definition, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from leadforge.llm import fingerprints
from leadforge.llm.fingerprints import compare, gram_hashes, likeness, winnow


def plain(text: str, gram: int, window: int) -> list[tuple[int, int]]:
    """Every window's smallest hash, the rightmost of equals, one window after the other."""
    gram = min(gram, len(text))
    hashes = [int(gram_hashes(np.array([ord(c) for c in text[i:i + gram]], np.uint64), gram)[0])
              for i in range(len(text) - gram + 1)] if text else []
    window, kept = min(window, len(hashes)), set()
    for start in range(len(hashes) - window + 1 if hashes else 0):
        least = min(h >> 32 for h in hashes[start:start + window])
        kept.add(max(i for i in range(start, start + window) if hashes[i] >> 32 == least))
    return [(hashes[i], i) for i in sorted(kept)]


def test_kept_hashes_match_the_definition(monkeypatch):
    draw = random.Random(1)
    for piece in (fingerprints.PIECE, 40):  # with 40, texts are read in many pieces
        monkeypatch.setattr(fingerprints, "PIECE", piece)
        for _ in range(300):
            text = "".join(draw.choices(draw.choice(["ab", "abcdefgh é漢😀"]), k=draw.choice([0, 1, 3, 10, 24, 25, 60, 200])))
            gram, window = draw.choice([1, 3, 8]), draw.choice([1, 2, 5, 8])
            found = winnow(text, gram, window)
            assert list(zip(found.hashes.tolist(), found.positions.tolist())) == plain(text, gram, window)


def test_every_long_common_passage_keeps_a_common_hash():
    draw = random.Random(2)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnop ", k=n))
    for _ in range(200):
        passage = letters(fingerprints.GRAM + fingerprints.WINDOW - 1)
        one, other = letters(draw.randint(0, 90)) + passage + letters(50), letters(draw.randint(0, 90)) + passage
        a, b = winnow(one), winnow(other)
        common = set(a.hashes.tolist()) & set(b.hashes.tolist())
        starts = {p - one.index(passage) for h, p in zip(a.hashes.tolist(), a.positions.tolist()) if h in common}
        assert any(0 <= start < fingerprints.WINDOW for start in starts)


def test_compare_handles_odd_texts(spark):
    long = "so many words, " * 40_000
    rows = [(1, None, "", "x"), (2, "", "short", "y"), (2, long, long, "z"), (3, "same text here", "same text here", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, other string, text_note string")
    got = compare(df, "text", {"other": "near"}).collect()
    assert [row.near for row in got] == [1.0, 0.0, 1.0, 1.0]
    assert [row.text_note for row in got] == ["x", "y", "z", None]
    assert [row.text_fingerprint == row.other_fingerprint for row in got] == [True, False, True, True]
    table = fingerprints.fingerprints(df)
    assert {row.doc_id for row in table.collect()} == {2, 3}
    assert compare(df.limit(0), "text", {"other": "near"}).collect() == []


def test_likeness_counts_repeated_hashes():
    half = likeness(winnow("ab" * 20, 2, 1), winnow("ab" * 10, 2, 1))
    assert 0.6 < half < 0.7
