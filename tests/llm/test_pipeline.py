"""The stages of corpus preparation on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

ODD = "doc_id long, text string, `a.b` int, deleted_lines string, number string"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    draw = random.Random(11)
    some = lambda n: " ".join(f"w{draw.randint(0, 5000)}" for _ in range(n))
    texts = {name: f"{some(80)}." for name in ("copied", "changed", "clean", "same id")}
    item, passage = f"{some(12)}? {some(6)}.", some(60)
    rows = [
        (1, texts["copied"]), (2, texts["copied"]), (None, texts["copied"]), (3, texts["changed"]), (4, texts["changed"][:-4] + "x."),
        (5, texts["clean"]), (5, texts["same id"]), (5, texts["clean"]), (6, f"{some(40)} {item} {some(40)}"),
        (7, f"{some(30)}.\n{passage}"), (8, f"{some(30)}.\n{passage}"), (9, None), (10, ""), (11, "too short"),
    ]
    folder = str(tmp_path_factory.mktemp("tables"))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    write("documents", [(*row, 1, "x", None) for row in rows], ODD)
    write("benchmark", [(1, item), (2, None)], "item_id long, text string")
    write("labels", [], "doc_id long, quality int, toxic int")
    return folder


def test_stages_keep_one_of_each_and_all_columns(spark, base):
    docs, ids = spark.read.parquet(f"{base}/documents.parquet"), []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, base).write.parquet(f"{base}/stage{k}")
        docs = spark.read.parquet(f"{base}/stage{k}")
        assert name == "tokenisation" or docs.columns == columns
        ids.append(sorted((r.doc_id or 0) for r in docs.collect()))
    rules, lines, near, leaks, tokens = ids
    assert rules == [0, 1, 2, 3, 4, 5, 5, 5, 6, 7, 8]
    assert len(near) == 7 and sum(i in (0, 1, 2) for i in near) == 1 and sum(i in (3, 4) for i in near) == 1
    assert near.count(5) == 2 and leaks == tokens == [i for i in near if i != 6]


def test_stages_take_empty_tables(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base).count() == 0
