"""Manifests, fingerprints and collocations against plain computations. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from changeflow.llm import fingerprints
from changeflow.llm.collocations import collocations
from changeflow.llm.fingerprints import fingerprint_components
from changeflow.llm.manifest import manifest, root_from, row_digest, siblings

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, `a.b` int"


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root, and each node's siblings from its run up."""
    ways, level, at = [[] for _ in nodes], list(nodes), list(range(len(nodes)))
    while len(level) > 1:
        for way, i in zip(ways, at, strict=True):
            run = i // 8 * 8
            way.extend(level[run : run + 8][: i - run] + level[i + 1 : run + 8])
        level, at = [_h(*level[i : i + 8]) for i in range(0, len(level), 8)], [i // 8 for i in at]
    return level[0], ways


def _manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        fields = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])
        groups[row[2]].append(((row[0] is not None, row[0] or 0), _h(*fields), row[0]))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_tree([leaf for _, leaf, _ in sorted(groups[name])]) for name in names]
    root, above = _tree([subroot for subroot, _ in trees])
    return Counter(
        (doc, leaf, subroot, root, _h(*way, *up))
        for name, (subroot, ways), up in zip(names, trees, above, strict=True)
        for (_, leaf, doc), way in zip(sorted(groups[name]), ways, strict=True)
    )


def test_manifest_equals_plain_trees(spark):
    draw = random.Random(5)
    rows = []
    for lang, n in {"en": 4200, "de": 65, "fr": 64, "é": 9, "": 8, None: 2, "x": 1, **{f"l{k}": 1 for k in range(5)}}.items():
        rows += [(draw.randrange(1 << 60), "s", lang, draw.choice([None, 3]), draw.choice(["", None, "Öl A"]), "t", 1) for _ in range(n)]
    rows += [rows[0], rows[0], (None, None, "en", None, None, None, None), (None, None, None, None, "x", None, None)]
    found = manifest(spark.createDataFrame(rows, DOCS), others={"source": F.col("source")})
    assert found.where(root_from(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert not found.where(root_from(row_digest(F.lit(1)), F.col("proof")) == F.col("root")).count()
    got = found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256))
    assert Counter(map(tuple, got.collect())) == _manifest(rows)
    assert manifest(spark.createDataFrame([], DOCS)).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum((2 * sum(h >> k & 1 for h in hashes) > len(hashes)) << k for k in range(64))


def _least_reachable(prints):
    """Least id of each component, by comparing all pairs."""
    label = {doc: doc for doc in prints}
    for a in sorted(prints):
        for b in prints:
            if label[a] != label[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {doc: new if x == old else x for doc, x in label.items()}
    return label


@pytest.mark.parametrize("most", [fingerprints.MOST, 4])
def test_fingerprint_components_equal_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(fingerprints, "MOST", most)  # 4: buckets are cut again
    draw = random.Random(6)
    originals = [[f"w{draw.randint(0, 3000)}" for _ in range(draw.randint(1, 200))] for _ in range(8)]
    texts = {1000: None, 1001: "", 1002: " \n", 1003: "A b", 1004: "a  b\n", 1005: "É\x85b c d"}
    for i in range(250):
        words = list(draw.choice(originals))
        for _ in range(draw.choice([0, 1, 1, 2, 4])):
            words[draw.randrange(len(words))] = f"V{draw.randint(0, 10**6)}"
        texts[i] = " ".join(words)
    rows = [*texts.items(), (3, texts[3]), (None, "a b")]
    prints = {doc: _fingerprint(text) for doc, text in texts.items()}
    label = _least_reachable(prints)
    expected = Counter((doc, f"{_fingerprint(text):016x}", label.get(doc)) for doc, text in rows)
    got = fingerprint_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == expected
    assert len(set(label.values())) < len(prints) - 50  # the texts do have links
    assert fingerprint_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_spanning_links_join_what_is_near():
    draw = np.random.default_rng(7)
    prints = np.concatenate([draw.integers(0, 1 << 64, 5, "u8"), np.uint64(1) << np.arange(40, dtype="u8")])
    table = np.bitwise_count(prints[:, None] ^ fingerprints.PIVOTS).astype("i1")
    links = fingerprints.spanning_links(prints, table)
    assert len(links) == 39 and all((prints[a] ^ prints[b]).item().bit_count() <= 3 for a, b in links)


def _collocations(rows, top, least, hidden):
    counts, result = defaultdict(Counter), set()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts["und" if lang is None else lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= least]
        gone = {
            part
            for p in found
            for n in range(2, len(p))
            for i in range(len(p) - n + 1)
            if 100 * f[p] >= hidden * f[part := p[i : i + n]]
        }
        scored = []
        for p in set(found) - gone:
            score, _, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return result


@pytest.mark.parametrize(("top", "least", "hidden"), [(5, 3, 80), (40, 2, 60), (10_000, 2, 80)])
def test_collocations_equal_all_phrases(spark, top, least, hidden):
    draw = random.Random(top)
    words = ["a", "B", "é", "\x85", "\x00", "d'", "lorem", "ipsum", *(f"w{k}" for k in range(30))]
    odds = [1 / (k + 1) for k in range(len(words))]
    fixed = ["lorem ipsum w20 w21 w22", "w3 w29 w28", "a w27 lorem", "w25 w26"]
    rows = [(None, None), ("en", ""), ("xx", "one two"), ("en", " .!\t\r\n")]
    for _ in range(150):
        parts = [draw.choice(fixed) if draw.random() < 0.15 else draw.choices(words, odds)[0] for _ in range(draw.randint(1, 60))]
        text = "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for p in parts)
        rows.append((draw.choice(["en", "en", "fr", None, "und"]), text))
    df = spark.createDataFrame(rows, "lang string, text string")
    got = collocations(df, top, least, hidden).collect()
    assert set(map(tuple, got)) == _collocations(rows, top, least, hidden) and len(got) == len(set(got))
    assert collocations(df.limit(0)).count() == 0
