"""Scores of the suffix tree against a plain version over dictionaries; the words are made up."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from leadforge.llm import suffix_tree

DEPTH, LEAST, WEIGHT, DIVERGENCE, SPELLING = suffix_tree.DEPTH, 2, 2.0, 8.0, 0.6
TEXTS = ["the cat sat on the mat", "the cats sat on mats", "a rat sat", "", None, "THE cat\tate  the rat", "über über die matte"] * 6


class PlainTree:
    """The same model, one context at a time."""

    def __init__(self, streams):
        self.counts = [defaultdict(Counter) for _ in range(DEPTH + 1)]
        for stream in streams:
            for i in range(DEPTH, len(stream)):
                for n in range(DEPTH + 1):
                    self.counts[n][stream[i - n:i]][stream[i]] += 1
        self.kept = [{c for c, after in level.items() if sum(after.values()) >= LEAST} for level in self.counts]
        whole, needed = [set(level) for level in self.kept], set()
        self.chances = {}
        for n, level in enumerate(whole):
            for context in level:
                for byte, times in self.counts[n][context].items():
                    if times >= LEAST:
                        parent = self.chance(context[1:], byte) if n else 1 / 256
                        self.chances[context, byte] = times / (sum(self.counts[n][context].values()) + WEIGHT) + self.share(context) * parent
        for n in range(DEPTH, 0, -1):
            self.kept[n] = {c for c in whole[n] if c in needed or self.gain(c) >= DIVERGENCE}
            needed = {c[1:] for c in self.kept[n]}

    def share(self, context):
        after = self.counts[len(context)][context].values()
        return (sum(n for n in after if n < LEAST) + WEIGHT) / (sum(after) + WEIGHT)

    def gain(self, context):
        lower, self.kept = self.kept, [set(level) for level in self.counts]
        self.kept = [{c for c in level if sum(self.counts[n][c].values()) >= LEAST} for n, level in enumerate(self.kept)]
        total = sum(n * math.log(self.chances[context, byte] / self.chance(context[1:], byte))
                    for byte, n in self.counts[len(context)][context].items() if n >= LEAST)
        self.kept = lower
        return total

    def chance(self, context, byte):
        if context not in self.kept[len(context)]:
            return self.chance(context[1:], byte) if context else 1 / 256
        if (context, byte) in self.chances:
            return self.chances[context, byte]
        return self.share(context) * (self.chance(context[1:], byte) if context else 1 / 256)


def test_scores_equal_a_plain_suffix_tree(spark):
    rows = list(enumerate(TEXTS)) + [(100, "the matter zq#7x sat"), (101, "a" * 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = lambda text: (text or "").encode().lower().split()
    stream = lambda text: b"\n" * DEPTH + b"".join(w + b" " for w in words(text)) + b"\n"
    tree = PlainTree([stream(text) for text in TEXTS])
    seen = Counter(w for text in TEXTS for w in [*words(text), b"\n"])
    for row in suffix_tree.score_texts(docs, docs.where("doc_id < 100"), common_share=0.02).collect():
        text, want, at = dict(rows)[row.doc_id], 0.0, DEPTH
        data = stream(text)
        for word in [*words(text), b"\n"]:
            end = at + len(word) + (word != b"\n")
            spelled = sum(math.log10(tree.chance(data[i - DEPTH:i], data[i])) for i in range(at, end))
            known = (1 - SPELLING) * seen[word] / sum(seen.values())
            want += math.log10(known + SPELLING * 10 ** spelled) if known else math.log10(SPELLING) + spelled
            at = end
        assert row.score == pytest.approx(want, rel=1e-9)


def test_likely_new_words_beat_noise(spark):
    training = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    new = spark.createDataFrame([(1, "mat rats cate"), (2, "mat xq#z 0vkj")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(new, training).collect()}
    assert got[1] > got[2] + 5
