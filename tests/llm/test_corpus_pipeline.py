"""The whole pipeline on small made-up tables: extra columns of any name, odd rows, and no rows at all."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "the of and house river stone light under green morning letter window garden".split()
DOCS = ("doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string, _score string, "
        "_own string, _copies string, root string, whole string, classes string")
EXTRA = ["kept", "n_words", "_score", "_own", "_copies", "root", "whole", "classes"]


def _extra(i):
    return [f"{name} {i}" for name in EXTRA]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Every fifth document is junk; from 300 on they are copies; the last are odd."""
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randrange(60, 150))) for _ in range(300)]
    texts = [t.replace(" ", "%%% ") if i % 5 == 0 else t for i, t in enumerate(texts)]
    texts += texts[1:5] + [None, "", " ", "word " * 3000]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i < 305 else None, None if i % 9 == 0 else f"s{i % 3}", None, *_extra(i)) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[3], (None, texts[7], None, None, None, *_extra("x"))], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_extra_columns_pass_through_the_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), name)
        assert docs.columns == columns
        rows = docs.collect()
        assert all([r[c] for c in EXTRA] == _extra("x" if r.doc_id is None else r.doc_id) for r in rows)
        left[name] = {r.doc_id for r in rows}
    good = {i for i in range(300) if i % 5}
    assert len(good & left["quality_rules"]) >= 0.95 * len(good) and not {i for i in range(0, 300, 5)} & left["quality_classifier"]
    assert not left["simhash_near_dedup"] & set(range(300, 304)) and len(left["simhash_near_dedup"]) >= 0.9 * len(good)
    assert left["mix_sources"] <= left["simhash_near_dedup"]


def test_run_gives_pieces_of_every_document_kept(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    assert found.count() > 200 and found.where(~F.col("restored") | (F.col("n_pieces") == 0)).count() == 0


def test_no_documents(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
