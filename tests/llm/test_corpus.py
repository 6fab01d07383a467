"""Operators on whole tables: shards, archives, repeated passages, near copies. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from changeflow.llm import shingles
from changeflow.llm.line_dedup import delete_repeated_lines
from changeflow.llm.near_copies import near_copies
from changeflow.llm.shards import RoomTree, pack_evenly, shard_documents
from changeflow.llm.warc import archive_report, payload_digest, read_archives, write_archives


def test_room_tree_finds_the_tightest():
    draw, tree, rooms = random.Random(1), RoomTree(), set()
    for shard in range(500):
        room = draw.randrange(100)
        tree.add(room, shard)
        rooms.add((room, shard))
        if shard % 3 == 0:
            gone = draw.choice(sorted(rooms))
            tree.remove(*gone)
            rooms.remove(gone)
        size = draw.randrange(110)
        assert tree.tightest(size) == min((r for r in rooms if r[0] >= size), default=None)
    assert tree.root.height <= 13


def test_packing_places_each_group_once():
    draw = random.Random(3)
    for _ in range(100):
        sizes = [(s, draw.randint(1, 30)) for s in {draw.randint(1, 10 ** draw.randint(1, 6)) for _ in range(40)}]
        shards = draw.randint(1, 12)
        runs = pack_evenly(sizes, shards)
        placed = sorted((r.size, r.first + i) for r in runs for i in range(r.count))
        assert placed == sorted((s, i) for s, n in sizes for i in range(n)) and {r.shard for r in runs} <= set(range(shards))


def test_shards_are_even_with_a_hot_text(spark):
    draw = random.Random(2)
    rows = [(i, "copy " * 20) for i in range(700)] + [(1000 + i, "x" * draw.randint(1, 300)) for i in range(1500)] + [(None, None)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0


@pytest.mark.parametrize("least", [0, 5])
def test_archives_round_trip(spark, least):
    rows = [(i, f"http://a.b/{i}\r\nX: é", f"<p>é{i % 7}" if i % 5 else None) for i in range(60)] + [(99, None, "big" * 50000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in archive_report(pages, least).collect()}
    first: dict = {}
    for page, _, html in rows:
        payload = (html or "").encode()
        original = first.setdefault(payload, page) if len(payload) >= least else page
        row = got.pop(page)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), payload_digest(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if original == page else ("revisit", original))
    assert not got


def test_every_range_size_reads_each_record_once(spark):
    pages = spark.range(40).selectExpr("id page_id", "'u' url", "repeat(cast(id as string), 300) html")
    archives = write_archives(pages)
    for size in (97, 1000, 1 << 20):
        assert sorted(r.record_id for r in read_archives(archives, size).collect()) == sorted(f"urn:page:{i}" for i in range(40))


def _later_copies(rows, least):
    """Non-blank lines of each text in a run of enough words that occurs before."""
    texts = [(i, [x for x in enumerate(t.split("\n"), 1) if x[1].strip()]) for i, t in sorted(set(rows))]
    found = defaultdict(set)
    for b, (doc, lines) in enumerate(texts):
        for start in range(len(lines)):
            best = 0
            for a, (_, other) in enumerate(texts[: b + 1]):
                for at in range(start if a == b else len(other)):
                    n = 0
                    while start + n < len(lines) and at + n < len(other) and lines[start + n][1] == other[at + n][1]:
                        n += 1
                    best = max(best, n)
            if sum(len(x.split()) for _, x in lines[start : start + best]) >= least:
                found[doc] |= {i for i, _ in lines[start : start + best]}
    return dict(found)


@pytest.mark.parametrize("least", [1, 5])
def test_later_copies_of_runs_go(spark, least):
    draw = random.Random(least)
    lines = [" ".join([f"w{k}"] * draw.randint(1, 3)) for k in range(4)] + [""]
    rows = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randint(0, 12)))) for i in range(12)]
    df = spark.createDataFrame([*rows, rows[4], (99, None)], "doc_id long, text string")
    got = delete_repeated_lines(df, least).collect()
    assert len(got) == 14
    texts = dict(rows)
    numbers = {r.doc_id: {i for i in r.deleted_lines if texts[r.doc_id].split("\n")[i - 1]} for r in got if r.deleted_lines}
    assert numbers == _later_copies(rows, least)


def _components(rows, width, percent):
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets[doc] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    label = {doc: doc for doc in sets}
    holders = defaultdict(list)
    for doc in sorted(sets):
        shared = Counter(other for token in sets[doc] for other in holders[token])
        for other, n in shared.items():
            if 100 * n >= percent * (len(sets[doc]) + len(sets[other]) - n) and label[doc] != label[other]:
                old, new = max(label[doc], label[other]), min(label[doc], label[other])
                label = {d: new if c == old else c for d, c in label.items()}
        for token in sets[doc]:
            holders[token].append(doc)
    return {(doc, len(sets[doc]), label[doc]) for doc in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, width, percent):
    draw = random.Random(4)
    originals = [[f"w{draw.randint(0, 3000)}" for _ in range(draw.randint(1, 150))] for _ in range(12)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "a b"), (1004, "A  b\n"), (1005, "a\x85b c")]
    for i in range(300):
        words = list(draw.choice(originals))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 5, 9])):
            words[draw.randrange(len(words))] = f"v{draw.randint(0, 10**6)}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_copies(df, width, percent).collect()} == _components(rows, width, percent)


def test_parity_bits_never_differ_in_more_places_than_the_sets():
    words = [f"w{i}" for i in range(900)]
    for changed in (0, 1, 7, 60, 900):
        other = [f"x{i}" if i < changed else w for i, w in enumerate(words)]
        one, two = (shingles.tokens(" ".join(w), 3) for w in (words, other))
        bits = sum(int(x).bit_count() for x in (shingles.parities(one) ^ shingles.parities(two)).view("u8"))
        assert bits <= len(np.setxor1d(one, two))
        assert (bits == 0) == (changed == 0)
