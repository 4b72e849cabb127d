"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from gondola.llm import jobs
from tests.conftest import data_dir
from tests.llm.test_text_operators import ODD, prose


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, prose(1, 40)), (None, prose(2, 40)), (7, prose(3, 40)), (7, prose(4, 40)), (8, prose(4, 40)),
            (None, prose(3, 40)), (9, prose(5, 40)), (9, prose(5, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert len(got) == 5 and set(got) == {rows[k] for k in (0, 1, 2, 3, 6)}


def test_toxic_documents_go_and_clean_ones_stay(spark):
    folder = data_dir("sf0.01")
    rate = {r.doc_id: (r.rate, r.posteriors) for r in jobs.domain_mixture(spark, folder).collect()}
    assert all(x == 0 for x, p in rate.values() if p[2] == max(p))
    assert all(x >= 1 for x, p in rate.values() if p[0] == max(p))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = [rate[r.doc_id][0] for r in labels.where("toxic = 1").collect()]
    clean = [rate[r.doc_id][0] for r in labels.where("toxic = 0 and quality = 1").collect()]
    assert sum(x == 0 for x in toxic) >= 0.9 * len(toxic) and sum(x >= 1 for x in clean) >= 0.9 * len(clean)


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_every_stage_takes_odd_rows_and_empty_tables(spark, tmp_path, number):
    """Null, empty and repeated rows, a very long text, and no rows at all."""
    rows = [*ODD, (None, None), (950, "ban lult " * 30_000), *((i, prose(i, 50)) for i in range(40))]
    docs = spark.createDataFrame([(i, t, None if i == 3 else "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(i, 1, 0) for i in range(30)] + [(903, 0, 0), (None, 1, 1), (905, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    _, stage = corpus_pipeline.STAGES[number]
    got = stage(spark, docs, str(tmp_path))
    last = number == len(corpus_pipeline.STAGES) - 1
    assert last or got.columns == docs.columns
    kept = got.collect()
    if not last:
        assert {i for i in range(40)} <= {r.doc_id for r in kept}
        assert all(r.text == prose(r.doc_id, 50) for r in kept if r.doc_id is not None and r.doc_id < 40)
    nothing = stage(spark, docs.limit(0), str(tmp_path))
    assert nothing.columns == got.columns and nothing.count() == 0
