"""Results collection: typed scan, latest values, duplicate content, the poll job."""

from __future__ import annotations

import json
from collections import defaultdict

from changeflow.operators.collection import typed_documents
from changeflow.plans import collection as cl
from changeflow.sources.collection import as_fields, as_text
from tests.conftest import assert_same_rows, rows_of, sql_rows


def test_scan_matches_sql(spark, medium):
    assert_same_rows(rows_of(cl.collection_scan(spark, medium)), sql_rows(medium, cl.COLLECTION_SCAN_SQL))


def test_latest_matches_sql(spark, medium):
    assert_same_rows(
        rows_of(cl.collection_latest_values(spark, medium)), sql_rows(medium, cl.COLLECTION_LATEST_VALUES_SQL)
    )


def _content(doc: str):
    d = json.loads(doc)
    d.pop("_id", None)
    return json.dumps(d, sort_keys=True)


def test_duplicates_brute_force(spark, medium):
    docs = spark.read.parquet(f"{medium}/analytics.parquet").collect()
    groups = defaultdict(list)
    for r in docs:
        groups[_content(r.doc)].append(r._id)
    expected = [(i, min(ids), len(ids)) for ids in groups.values() if len(ids) > 1 for i in ids]
    assert_same_rows(rows_of(cl.collection_duplicate_docs(spark, medium)), expected)


def test_print_job_round_trip(spark, small):
    out = {r._id: r.line for r in cl.collection_print_job(spark, small).collect()}
    docs = {r._id: r.doc for r in spark.read.parquet(f"{small}/analytics.parquet").collect()}
    assert set(out) == set(docs)
    for k, doc in docs.items():
        assert json.loads(out[k]) == json.loads(doc)


def test_documents_with_fields_read_back_alike(spark):
    rows = [("a1", '{"_id":{"$oid":"a1"},"query":"genre_counts","epoch":3,"genero":"jazz","plays":7}')]
    docs = spark.createDataFrame(rows, "_id string, doc string")
    fields = as_fields(docs)
    assert fields.select("_id", "epoch", "genero", "plays").first() == ("a1", 3, "jazz", 7)
    assert typed_documents(as_text(fields)).collect() == typed_documents(docs).collect()
