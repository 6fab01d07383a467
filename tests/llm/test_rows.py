"""Tables with odd columns and repeated rows. All texts are made up."""

from __future__ import annotations

from collections import Counter

from changeflow.llm.decontamination import clean_documents
from changeflow.llm.line_dedup import delete_repeated_lines, without_repeated_lines
from changeflow.llm.rows import numbered, unpacked
from changeflow.llm.warc import archive_report, payload_digest

ODD = "doc_id long, text string, deleted_lines string, `a.b` int, key string, number int, row string, `x``y` int"


def test_columns_of_any_name_stay(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    rows = [(i, f"own {i}\n{passage}", "d", i, "k", 1, "r", 2) for i in range(3)] + [(None, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, ODD)
    left = without_repeated_lines(docs)
    assert sorted(r.text or "" for r in left.collect()) == ["", f"own 0\n{passage}", "own 1", "own 2"]
    assert left.select(*unpacked(docs.columns)).schema.names == docs.columns
    assert Counter(map(tuple, left.select(*unpacked(docs.columns)).collect())) == Counter(rows)
    assert delete_repeated_lines(docs).columns == [*(c for c in docs.columns if c != "deleted_lines"), "deleted_lines"]
    back = numbered(docs, "rows").select(*unpacked(docs.columns))
    assert back.columns == docs.columns and Counter(map(tuple, back.collect())) == Counter(rows)
    items = spark.createDataFrame([(i, f"{passage} i{i}? yes{i}") for i in range(4)], "item_id long, text string")
    for at_once in (1, 100):
        kept = clean_documents(docs, items, at_once)
        assert kept.columns == docs.columns and kept.count() == 4


def test_repeated_pages_have_a_record_each(spark):
    rows = [(1, "u", "A"), (2, "u", "A"), (2, "u", "B"), (2, "u", "A"), (None, "u", "A"), (3, "u", "B"), (1, "u", "A")]
    got = archive_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    a, b = payload_digest(b"A"), payload_digest(b"B")
    assert Counter((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in got) == Counter(
        [(1, a, "response", None)] * 2 + [(2, a, "revisit", 1)] * 2 + [(2, b, "response", None), (3, b, "revisit", 2), (None, a, "response", None)]
    )
