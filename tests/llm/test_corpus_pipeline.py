"""Each stage of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, n_words string, had_text string, id string, _text string"


def _text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def _docs(spark, *rows):
    return spark.createDataFrame([(i, t, len(t or ""), "a", "b", "c", "d") for i, t in rows], SCHEMA)


def _left(frame):
    rows = frame.collect()
    assert all(tuple(r)[-4:] == ("a", "b", "c", "d") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items; item 1 stands in text 7."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, " ".join(_text(7).split()[20:40])), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_quality_rules(spark, folder):
    docs = _docs(spark, (1, _text(1)), (1, "too short"), (2, None), (3, ""), (4, "again " * 50), (5, _text(5)))
    assert _left(corpus_pipeline.quality_rules(spark, docs, folder)) == [(1, _text(1)), (5, _text(5))]


def test_line_dedup(spark, folder):
    docs = _docs(spark, (1, _text(1)), (1, _text(2)), (2, _text(1)), (3, f"{_text(2)}\n{_text(3)}"), (4, None), (5, ""))
    want = [(1, _text(1)), (1, _text(2)), (3, _text(3)), (4, None), (5, "")]
    assert _left(corpus_pipeline.line_dedup(spark, docs, folder)) == sorted(want, key=str)


def test_near_dedup_tells_texts_of_one_id_apart(spark, folder):
    near = _text(1) + " end"
    docs = _docs(spark, (1, _text(1)), (2, near), (2, _text(2)), (3, _text(3)), (3, _text(3)), (4, None), (5, ""), (None, _text(6)))
    want = [(1, _text(1)), (2, _text(2)), (3, _text(3)), (4, None), (5, ""), (None, _text(6))]
    assert _left(corpus_pipeline.near_dedup(spark, docs, folder)) == sorted(want, key=str)


def test_decontamination_tells_texts_of_one_id_apart(spark, folder):
    docs = _docs(spark, (1, _text(7)), (1, _text(8)), (2, None), (3, ""), (None, _text(7)))
    assert _left(corpus_pipeline.decontamination(spark, docs, folder)) == [(1, _text(8)), (2, None), (3, "")]


def test_encoding(spark, folder):
    docs = _docs(spark, (1, _text(1)), (2, ""), (3, None))
    got = {r.doc_id: r for r in corpus_pipeline.encoding(spark, docs, folder).collect()}
    assert len(got[1].ids) == got[1].n_tokens >= 60
    assert (got[2].ids, got[3].ids) == ([], None)
    assert all(r.same and r.restored and r._text == "d" for r in got.values())


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_empty_table(spark, folder, name, stage):
    assert stage(spark, _docs(spark, (1, "")).limit(0), folder).count() == 0
