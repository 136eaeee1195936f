"""Which edited copies of benchmark items are found.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from leadforge.llm.decontaminate import ItemIndex, _verified, distance_within, words_of

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("ka lo mi nu pe ri sa to vu wy".split(), k=draw.choice([1, 2, 3, 3]))) for _ in range(n)]


def misspelled(draw: random.Random, word: str) -> str:
    at = draw.randrange(len(word))
    return word[:at] + draw.choice(LETTERS) + word[at + 1:]


def share_found(items: list[str], copies: list[str], around) -> float:
    """Share of the copies that stay 80 % alike and are found inside a longer text."""
    pairs = [(i, item, copy) for i, (item, copy) in enumerate(zip(items, copies))]
    alike = [i for i, item, copy in pairs
             if distance_within(b" ".join(words_of(item)), b" ".join(words_of(copy))) <= 0.2 * len(b" ".join(words_of(item)))]
    docs = [words_of(around(copy)) for copy in copies]
    got = {(doc, item) for doc, item, _, _ in _verified(ItemIndex(list(enumerate(items))), docs, 0.8)}
    assert all(doc == item for doc, item in got) and len(alike) > len(items) / 2
    return sum((i, i) in got for i in alike) / len(alike)


@pytest.mark.parametrize("share, least", [(0, 1), (0.15, 0.97), (0.3, 0.9), (0.5, 0.7)])
def test_copies_with_misspelled_words_are_found(share, least):
    draw = random.Random(4)
    items = [words(draw, 35) for _ in range(150)]
    copies = [" ".join(misspelled(draw, w) if draw.random() < share else w for w in item) for item in items]
    around = lambda copy: " ".join([*words(draw, 37), copy, *words(draw, 40)])
    assert share_found([" ".join(item) for item in items], copies, around) >= least


def test_copies_inside_unspaced_text_are_found():
    draw = random.Random(5)
    signs = lambda n: "".join(chr(draw.randint(0x4E00, 0x5E00)) for _ in range(n))
    items = [signs(60) for _ in range(50)]
    edited = ["".join(sign if draw.random() < 0.9 else signs(1) for sign in item) for item in items]
    around = lambda copy: signs(33) + copy + signs(50)
    assert share_found(items, items, around) == 1
    assert share_found(items, edited, around) >= 0.9
