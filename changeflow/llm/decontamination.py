"""Benchmark items that leaked into training texts.

The test items are indexed by their words, with BM25 weights. A training text is read
in overlapping passages, and each passage is a query that retrieves every item above a
score. Scores are shares of what the item would score against itself, so one threshold
fits short and long items. An item is looked for in passages of two to four times its
own length, whatever other items there are.

Retrieval works as in block-max WAND. A passage's words are added up by their greatest
weight in any item, from the least on; the pivot is where the sum reaches half the threshold. An
item without a word from the pivot on can't reach it. Of the blocks of items that have such a
word, those whose greatest weights are too low are skipped, then single items, and only what is
left is scored in full. What is retrieved counts as leaked only if enough of both the item's
question and its answer stands in the passage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.rows import numbered, unpacked
from changeflow.session import materialize

K1, B = 1.2, 0.75
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
SHINGLE = 5
BLOCK = 16
#: Weights are whole numbers, so that sums don't depend on their order.
UNIT = 1_000_000
#: Where the pivot is, as a share of the threshold. Earlier ones leave less to the words before them.
PIVOT = 0.5
#: Words of texts that are searched at once.
AT_ONCE = 50_000
#: Items indexed at once, about; a larger benchmark is searched for in several passes.
ITEMS_AT_ONCE = 2000

LEAKS = "array<struct<item_id:bigint,score:double,question:double,answer:double>>"

_words = re.compile(r"\w+").findall


def words(text: str | None) -> list[str]:
    return _words((text or "").lower())


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text up to its last sentence, and that; a single sentence is both."""
    parts = re.split(r"(?<=[.?!:])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


def _overlap(part: list[str], passage: str) -> float:
    """The share of a part's word shingles that stand in a passage."""
    width = min(SHINGLE, len(part))
    found = [f" {' '.join(part[i : i + width])} " in passage for i in range(len(part) - width + 1)]
    return sum(found) / len(found) if width else 1.0


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the runs that begin at ``starts``, and the run that each is in."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of the values of each."""
    found, where = np.unique(keys, return_inverse=True)
    return found, np.bincount(where, values, len(found)).astype("i8")


@dataclass(frozen=True)
class Collection:
    """What weights need to know of all items: their number, mean length, and how many have each word."""

    total: int
    mean: float
    holders: Counter

    @classmethod
    def of(cls, texts: Iterable[str]) -> Collection:
        found = [x for x in map(words, texts) if x]
        return cls(len(found), sum(map(len, found)) / max(len(found), 1), Counter(w for x in found for w in set(x)))

    def weights(self, found: list[str]) -> dict[str, int]:
        """The share of each word in an item's score against itself."""
        weighed = {}
        for term, n in Counter(found).items():
            rarity = np.log1p((self.total - self.holders[term] + 0.5) / (self.holders[term] + 0.5))
            weighed[term] = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(found) / self.mean))
        own = sum(weighed.values())
        return {term: round(UNIT * weight / own) for term, weight in weighed.items()}


def reach(length: int) -> int:
    """Passages for an item of ``length`` words begin at every multiple of this, and are twice as long."""
    return max(16, 1 << (length - 1).bit_length())


class ItemIndex:
    """An inverted index of test items (number, words) of one reach."""

    def __init__(self, items: list[tuple[int, list[str]]], every: Collection, step: int):
        weighed = [every.weights(found) for _, found in items]
        greatest: dict[str, int] = {}
        for weights in weighed:
            for term, weight in weights.items():
                greatest[term] = max(weight, greatest.get(term, 0))
        #: Terms are numbered from the least of these weights on.
        self.terms = {term: i for i, term in enumerate(sorted(greatest, key=lambda t: (greatest[t], t)))}
        self.greatest = np.array(sorted(greatest.values()), "i8")
        self.step, self.count = step, len(items)
        self.numbers = np.array([number for number, _ in items])
        postings = [(self.terms[t] * self.count + i, w) for i, weights in enumerate(weighed) for t, w in weights.items()]
        #: Postings by term, then item; and the greatest weight of each term in each block of items.
        self.keys, self.weights = np.array(sorted(postings), "i8").reshape(-1, 2).T
        term, item = np.divmod(self.keys, self.count)
        self.blocks = -(-self.count // BLOCK)
        self.block_keys, first = np.unique(term * self.blocks + item // BLOCK, return_index=True)
        self.block_weights = np.maximum.reduceat(self.weights, first)
        borders = np.arange(len(self.terms) + 1)
        self.starts = np.searchsorted(self.keys, borders * self.count)
        self.block_starts = np.searchsorted(self.block_keys, borders * self.blocks)

    def retrieve(self, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages, items and scores above the threshold, for terms (-1: none) that stand at ``places``."""
        half, ids = places[ids >= 0] // self.step, ids[ids >= 0]
        width, least = len(self.terms).bit_length(), int(MIN_SCORE * UNIT)
        # A passage is a half and the next one.
        pairs = np.unique(np.concatenate([half << width | ids, half - 1 << width | ids]))
        passage, term = pairs >> width, pairs & (1 << width) - 1
        passages, first, counts = np.unique(passage, return_index=True, return_counts=True)
        summed = np.cumsum(self.greatest[term])
        summed -= np.repeat(summed[first] - self.greatest[term[first]], counts)
        pivotal = summed >= PIVOT * least
        before = counts - np.bincount(np.repeat(np.arange(len(counts)), counts)[pivotal], minlength=len(counts)).astype("i8")
        # What the words before the pivot can add to any score.
        rest = np.where(before > 0, summed[first + np.maximum(before, 1) - 1], 0)
        query = np.repeat(np.arange(len(passages)), counts)[pivotal]
        term_p = term[pivotal]

        start, stop = self.block_starts[term_p], self.block_starts[term_p + 1]
        run, at = _spread(start, stop - start)
        opened, bound = _sums(query[run] * self.blocks + self.block_keys[at] % self.blocks, self.block_weights[at])
        opened = opened[bound + rest[opened // self.blocks] >= least]

        held = np.isin(query, opened // self.blocks)
        query, start, stop = query[held], self.starts[term_p[held]], self.starts[term_p[held] + 1]
        run, at = _spread(start, stop - start)
        item = self.keys[at] % self.count
        inside = np.isin(query[run] * self.blocks + item // BLOCK, opened)
        likely, score = _sums((query[run] * self.count + item)[inside], self.weights[at][inside])
        kept = score + rest[likely // self.count] >= least
        (query, item), score = np.divmod(likely[kept], self.count), score[kept]

        run, at = _spread(first[query], before[query])
        wanted = term[at] * self.count + item[run]
        place = np.minimum(np.searchsorted(self.keys, wanted), max(len(self.keys) - 1, 0))
        score = score + np.bincount(run, np.where(self.keys[place] == wanted, self.weights[place], 0), len(score)).astype("i8")
        above = score >= least
        return passages[query[above]], self.numbers[item[above]], score[above]


class LeakSearch:
    """Finds items (item_id, text) in texts. Items without a word are passed over."""

    def __init__(self, rows: Iterable[tuple[int | None, str]], every: Collection):
        self.items = [(item, *map(words, question_and_answer(text))) for item, text in rows if words(text)]
        found = [(i, words(text)) for i, (_, text) in enumerate(row for row in rows if words(row[1]))]
        steps = sorted({reach(len(x)) for _, x in found})
        self.indexes = [ItemIndex([x for x in found if reach(len(x[1])) == step], every, step) for step in steps]
        #: Numbers of all words, and the term of each in every index; the last stands for all other words.
        self.terms = {word: i for i, word in enumerate({word: None for index in self.indexes for word in index.terms})}
        self.terms_of = [np.array([*(index.terms.get(word, -1) for word in self.terms), -1], "i8") for index in self.indexes]

    def search(self, texts: Iterable[str | None]) -> list[list[dict]]:
        """For each text the items that leaked into it, each with its best passage's figures."""
        found, held, size = [], [], 0
        for text in texts:
            held.append(words(text))
            size += len(held[-1])
            if size >= AT_ONCE:
                found += self._search(held)
                held, size = [], 0
        return found + self._search(held)

    def _search(self, texts: list[list[str]]) -> list[list[dict]]:
        leaks: list[dict[int, dict]] = [{} for _ in texts]
        flat, lengths = [w for text in texts for w in text], np.array([len(text) for text in texts], "i8")
        ids = np.fromiter(map(self.terms.get, flat, repeat(len(self.terms))), "i8", len(flat))
        for index, terms in zip(self.indexes, self.terms_of, strict=True):
            # Texts begin at a passage's start, with a half between them.
            room = (-(-lengths // index.step) + 1) * index.step
            begins = np.cumsum(room) - room + index.step
            places = _spread(begins, lengths)[1]
            for passage, i, score in zip(*(x.tolist() for x in index.retrieve(terms[ids], places)), strict=True):
                k = int(np.searchsorted(begins, (passage + 1) * index.step, "right")) - 1
                start = max(passage * index.step - int(begins[k]), 0)
                item, question, answer = self.items[i]
                passage_text = f" {' '.join(texts[k][start : passage * index.step - int(begins[k]) + 2 * index.step])} "
                asked, answered = _overlap(question, passage_text), _overlap(answer, passage_text)
                if min(asked, answered) >= MIN_OVERLAP and score > leaks[k].get(i, {"score": 0})["score"] * UNIT:
                    leaks[k][i] = {"item_id": item, "score": score / UNIT, "question": asked, "answer": answered}
        return [list(found.values()) for found in leaks]


def leak_searches(benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> tuple[int, Iterator[LeakSearch]]:
    """The number of searches over all items (item_id, text), and the searches, each built when it is asked for.

    A search holds ``at_once`` items or about that. What it finds doesn't depend on the
    others in it: word counts and the mean length are taken over all items.
    """

    @F.pandas_udf("array<string>")
    def all_words(texts: pd.Series) -> pd.Series:
        return texts.map(words)

    items = benchmark.where("text is not null").select("item_id", "text", all_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0)
    total, mean = items.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    passes = max(1, -(-total // at_once))
    terms = items.select(F.explode(F.array_distinct("words")).alias("word"))

    def build(k: int) -> LeakSearch:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        here = part.select(F.explode("words").alias("word")).distinct()
        holders = Counter(dict(terms.join(here, "word").groupBy("word").count().collect()))
        rows = sorted(map(tuple, part.select("item_id", "text").collect()), key=lambda r: (len(r[1]), r[1]))
        return LeakSearch(rows, Collection(total, mean or 1.0, holders))

    return passes, map(build, range(passes))


def leaked_items(text: Column, index: LeakSearch) -> Column:
    """The items of an index that leaked into a text; none for a null or empty one."""

    def search(texts: pd.Series) -> pd.Series:
        return pd.Series(index.search(texts), dtype=object)

    return F.pandas_udf(search, LEAKS)(text)


def _leaks(docs: DataFrame, key: str, passes: int, indexes: Iterator[LeakSearch]) -> DataFrame:
    """A row for each document and leaked item. Of several passes, each is written before the next index is built."""
    found = []
    for index in indexes:
        part = docs.select(key, leaked_items(F.col("text"), index).alias("leaks")).select(key, F.inline("leaks"))
        found.append(part if passes == 1 else materialize(part, "benchmark_leaks"))
    return reduce(DataFrame.union, found)


def leak_report(docs: DataFrame, benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """A row for each document and item that leaked into it: doc_id, item_id, score, question, answer.

    Null and empty texts have no leaks, repeated rows have theirs each, and without
    documents or items there are none.
    """
    return _leaks(docs, "doc_id", *leak_searches(benchmark, at_once))


def clean_documents(docs: DataFrame, benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The documents into which no item leaked, with all their columns.

    For several passes the documents are written once, with a number for each row,
    since ids may be null or repeated.
    """
    passes, indexes = leak_searches(benchmark, at_once)
    if passes == 1:
        return docs.where(F.size(leaked_items(F.col("text"), next(indexes))) == 0)
    rows = numbered(docs, "benchmark_leaks")
    leaked = _leaks(rows.select("number", "row.text"), "number", passes, indexes).select("number").distinct()
    return rows.join(leaked, "number", "left_anti").select(*unpacked(docs.columns))
