"""Stages of the corpus pipeline on odd tables: repeated ids, clashing columns, no rows.  All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, n_chars long, bits string, key_x string, _bits int, possible boolean"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("ka lo mi nu pe ri sa to vu wy".split(), k=draw.randint(2, 4))) for _ in range(n))


def table(spark, rows: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, text, "aa", None if text is None else len(text), "b", "k", 1, True) for i, text in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with a benchmark of one item."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, words(900, 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_tables_without_rows(spark, folder, name, stage):
    empty = table(spark, [(1, "x")]).limit(0)
    got = stage(spark, empty, folder)
    assert got.collect() == [] and (name == "packing" or got.columns == empty.columns)


def test_passages_are_cut_from_the_text_that_holds_them(spark, folder):
    passage = words(1, 70)
    texts = [(1, f"{words(2, 60)} {passage}"), (2, f"{words(3, 40)} {passage} {words(4, 40)}"), (2, words(5, 200)), (2, "few words"),
             (3, words(6, 90)), (None, words(7, 80)), (None, None), (4, passage)]
    got = corpus_pipeline.cut_shared_passages(spark, table(spark, texts), folder)
    left = {(row.doc_id, row.text) for row in got.collect()}
    assert {texts[2], texts[3], texts[4], texts[5], texts[6]} <= left
    assert sum(passage in (text or "") for _, text in left) == 1  # one of three copies stays
    assert all(row.text is None or row.n_chars == len(row.text) for row in got.collect()) and got.columns == table(spark, []).columns


def test_a_popular_passage_is_cut_from_every_copy(spark, folder):
    passage = words(11, 60)
    texts = [(i, f"{words(100 + i, 12)} {passage} {words(300 + i, 12)}") for i in range(60)]
    left = {row.doc_id: row.text for row in corpus_pipeline.cut_shared_passages(spark, table(spark, texts), folder).collect()}
    assert passage in left[0]
    assert all(left[i].split() == f"{words(100 + i, 12)} {words(300 + i, 12)}".split() for i in range(1, 60))


def test_only_the_row_with_the_item_goes(spark, folder):
    texts = [(1, f"{words(20, 30)} {words(900, 30)}"), (1, words(21, 60)), (2, words(22, 60)), (None, None)]
    got = corpus_pipeline.drop_contaminated(spark, table(spark, texts), folder).collect()
    assert sorted((row.doc_id or 0, row.text or "") for row in got) == sorted((i or 0, text or "") for i, text in texts[1:])


def test_only_the_row_without_letters_goes(spark, folder):
    texts = [*((i, words(i, 40)) for i in range(30)), (3, "12 34 !"), (40, None), (41, "")]
    got = corpus_pipeline.keep_languages(spark, table(spark, texts), folder).collect()
    assert sorted(row.doc_id for row in got) == list(range(30)) and all("!" not in row.text for row in got)


def test_near_duplicates_with_a_column_named_like_the_fingerprint(spark, folder):
    one = words(50, 80)
    texts = [(1, one), (1, one), (2, one), (1, words(51, 80)), (3, words(52, 80))]
    got = corpus_pipeline.drop_near_duplicates(spark, table(spark, texts), folder).collect()
    assert sorted((row.doc_id, row.text, row.bits) for row in got) == sorted((i, text, "b") for i, text in [texts[0], *texts[3:]])


def test_run_packs_what_all_stages_keep(spark, folder):
    data = os.path.join(folder, "documents.parquet")
    texts = [*((i, words(700 + i, 50)) for i in range(20)), (20, words(700, 50)), (21, f"{words(900, 30)} {words(60, 9)}"), (22, "...")]
    table(spark, texts).write.parquet(data)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in packed) == list(range(20))
    assert all(row.offset + row.length <= 2048 for row in packed)
