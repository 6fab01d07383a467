"""Phrases of two to four words that stand together more often than their parts stand apart.

A phrase's score is twice its count over the counts of its two parts, at the cut where
that is lowest, in millionths. Phrases grow word by word, best first. Whatever begins with
a phrase P occurs no more often than P, and its first part at the first cut is P's first
word, so its score is at most 2 f(P) / (f(P) + f(first word)). Each language has a least
score, at first that of its pair at twice the wanted rank; only phrases whose bound
reaches it are grown. If fewer phrases than wanted survive above the least score, it is
lowered for that language and growth goes on.

A phrase is hidden by a longer one that has most of its occurrences. One more word tells:
a phrase that still longer ones hide is hidden by their part with one word more, too.

Tasks count phrases in large parts of the texts before anything is shuffled. What may
grow reaches them as a bit table of fixed size: it never misses a phrase, and those that
share a bit by chance are only counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import materialize

MIN_COUNT = 30
TOP = 2000
HIDDEN_PERCENT = 80
UNIT = 2_000_000

#: Between words of different pieces; no byte of UTF-8 text.
BORDER = b"\xff"
_ENDS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + BORDER * len(_ENDS)
)

#: Bytes of text whose words a task numbers and counts at once.
AT_ONCE = 1_000_000
TABLE_BITS = 1 << 25
_PART = 1 << 15  # bits that one row of Spark's bitmap functions holds

_JOB = "collocations"
_ODD = np.uint64(0x9E3779B97F4A7C15)

#: Which phrases to count: any of the alternatives, each a list of (first word, words,
#: bit table) of which all must hold.
Wanted = list[list[tuple[int, int, np.ndarray]]]


def _slot(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """The bit of each phrase, from the hashes of its words."""
    found = np.full(len(words[0]), xxhash.xxh3_64_intdigest(lang.encode()), "u8")
    for word in words:
        found = ((found ^ (found >> np.uint64(31))) * _ODD) + word
    found = (found ^ (found >> np.uint64(29))) * _ODD
    return (found >> np.uint64(32)) % np.uint64(TABLE_BITS)


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        return found


def number_words(text: bytes) -> tuple[bytes, np.ndarray]:
    """The distinct words of cleaned text, joined by blanks, and the text as their numbers; 0 is a border."""
    numbers = _Numbers({BORDER: 0})
    words = text.replace(BORDER, b" " + BORDER + b" ").split()
    ids = np.fromiter(map(numbers.__getitem__, words), "i4", len(words))
    return b" ".join(numbers), ids


def count_phrases(lang: str, words: list[bytes], ids: np.ndarray, size: int, wanted: Wanted | None) -> tuple[pa.Array, np.ndarray]:
    """The phrases of ``size`` words in a numbered text, and their counts."""
    count = max(len(ids) - size + 1, 0)
    inside = np.ones(count, bool)
    for k in range(size):
        inside &= ids[k : k + count] != 0
    if wanted is not None:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
        kept = np.zeros(count, bool)
        for alternative in wanted:
            places = np.flatnonzero(inside)
            for first, length, table in alternative:
                slot = _slot(lang, [hashes[ids[places + (first + k)]] for k in range(length)])
                places = places[(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype("u1")) & 1 == 1]
            kept[places] = True
        inside = kept
    starts = np.flatnonzero(inside)
    # A phrase's name is a number in base len(words); long ones are renamed to fit 63 bits.
    names, span = ids[starts].astype("i8"), len(words)
    for k in range(1, size):
        if span * len(words) >= 1 << 63:
            names, span = np.unique(names, return_inverse=True)[1].astype("i8"), len(names)
        names, span = names * len(words) + ids[starts + k], span * len(words)
    _, places, counts = np.unique(names, return_index=True, return_counts=True)
    spelled, places = pa.array(words, pa.binary()), starts[places]
    parts = [spelled.take(pa.array(ids[places + k])) for k in range(size)]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())) if size > 1 else parts[0]
    return phrases.cast(pa.string()), counts


def _parts(text: bytes) -> Iterator[bytes]:
    """Cleaned text in parts of about ``AT_ONCE`` bytes; a piece is never cut."""
    start = 0
    while len(text) - start > AT_ONCE and (end := text.find(BORDER, start + AT_ONCE)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def _numbered(texts: DataFrame) -> DataFrame:
    """Texts of a language put together in large parts and cut into words once: lang, words, ids."""

    def numbered(held: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, found in held.items():
            for part in _parts(BORDER.join(found)):
                words, ids = number_words(part)
                yield pa.RecordBatch.from_pydict({"lang": [lang], "words": [words], "ids": [ids.tobytes()]})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                held.setdefault(lang.as_py(), []).append(text.as_py().translate(_CLEAN))
                size += len(held[lang.as_py()][-1])
                if size >= AT_ONCE:
                    yield from numbered(held)
                    held, size = {}, 0
        yield from numbered(held)

    return texts.mapInArrow(number, "lang string, words binary, ids binary")


def _counts(numbered: DataFrame, size: int, wanted: Wanted | None = None) -> DataFrame:
    """How often each phrase of ``size`` words occurs: lang, phrase, a."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, ids in zip(*batch.columns, strict=True):
                lang, ids = lang.as_py(), np.frombuffer(ids.as_buffer(), "i4")
                phrases, counts = count_phrases(lang, words.as_py().split(b" "), ids, size, wanted)
                langs = pa.array([lang]).take(pa.array(np.zeros(len(counts), "i8")))
                yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts)], ["lang", "phrase", "a"])

    found = numbered.mapInArrow(count, "lang string, phrase string, a long")
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _table(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit table of (lang, phrase), all of ``size`` words. Its size is fixed, however many there are."""

    @F.arrow_udf("long")
    def slot(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        langs, found = np.array(langs.to_pylist(), object), np.zeros(len(phrases), "i8")
        words = [word for phrase in phrases.to_pylist() for word in phrase.encode().split(b" ")]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words)).reshape(-1, size)
        for lang in set(langs):
            here = langs == lang
            found[here] = _slot(lang, list(hashes[here].T)).view("i8")
        return pa.array(found)

    slots = phrases.select(slot("lang", "phrase").alias("slot"))
    parts = slots.groupBy(F.floor(F.col("slot") / _PART).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % _PART).alias("bits")
    )
    table = np.zeros(TABLE_BITS // 8, "u1")
    for part, bits in parts.collect():  # at most TABLE_BITS / _PART rows
        table[part * _PART // 8 :][: len(bits)] = np.frombuffer(bits, "u1")
    return table


def _score(top: str, l: str, r: str) -> Column:
    # Decimals: the product may pass 64 bits.
    return F.expr(f"cast({top} as decimal(19,0)) * {UNIT} div (cast({l} as decimal(19,0)) + {r})")


def _scored(phrases: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """Adds l, r and score at the lowest-scoring cut, and ``bound`` for longer phrases.

    Phrases that have a part unknown to ``known`` go.
    """
    words = F.split("phrase", " ")
    cuts = [
        F.struct(
            F.lit(k).alias("k"),
            F.array_join(F.slice(words, 1, k), " ").alias("left"),
            F.array_join(F.slice(words, k + 1, size - k), " ").alias("right"),
        )
        for k in range(1, size)
    ]
    left = known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    cut = phrases.select("lang", "phrase", "a", F.inline(F.array(*cuts)))
    cut = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", _score("a", "l", "r"))
    found = cut.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"),
        F.min(F.when(F.col("k") == 1, F.col("l"))).alias("first"),
        F.count(F.lit(1)).alias("cuts"),
    )
    return found.where(F.col("cuts") == size - 1).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score", _score("a", "a", "first").alias("bound")
    )


def _least_scores(pairs: DataFrame, rank: int) -> DataFrame:
    """For each language the score of its pair at ``rank``, or 0 if it has fewer: lang, least."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), "phrase")
    best = pairs.select("lang", "score", F.row_number().over(order).alias("nth")).where(F.col("nth") <= rank)
    reached = F.when(F.max("nth") == rank, F.min("score")).otherwise(0)
    return best.groupBy("lang").agg(reached.alias("least"))


def _without_first(phrase: str) -> Column:
    return F.regexp_extract(phrase, "(?s)^[^ ]* (.*)$", 1)


def _survivors(phrases: DataFrame, longer: DataFrame, hidden_percent: int) -> DataFrame:
    """The phrases that no phrase of one more word hides."""
    inner = F.array(F.regexp_extract("phrase", "(?s)^(.*) [^ ]*$", 1), _without_first("phrase"))
    around = longer.select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    found = phrases.join(around, ["lang", "phrase"], "left")
    return found.where(F.coalesce(100 * F.col("longer") < hidden_percent * F.col("a"), F.lit(True))).drop("longer")


def collocations(
    docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, hidden_percent: int = HIDDEN_PERCENT
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut, ``n`` all words of the
    language. Phrases lie within pieces between ``.,;:!?`` and line ends, and A-Z counts as
    a-z. Candidates occur ``min_count`` times or more. Ranks go by score, then ``a``, then
    the phrase's bytes. A null language is ``und``; null and empty texts hold no words;
    repeated rows count each time; a language without candidates gives no rows.
    """
    texts = docs.where("text is not null").select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    enough = F.col("a") >= min_count
    texts = materialize(_numbered(texts), _JOB, "numbered")
    every = materialize(_counts(texts, 1), _JOB, "words")
    totals = every.groupBy("lang").agg(F.sum("a").alias("n"))
    words = every.where(enough)
    table = _table(words, 1)
    pairs = materialize(_counts(texts, 2, [[(0, 1, table), (1, 1, table)]]).where(enough), _JOB, "pairs")
    scored = materialize(_scored(pairs, words, 2), _JOB, "scored_pairs")
    short = words.union(pairs)

    settled, rank = [], 2 * top
    while True:
        least = materialize(_least_scores(scored, rank), _JOB, "least")
        grown = _grown(texts, scored, short, least, enough, hidden_percent)
        found = materialize(grown, _JOB, "survivors")
        done = found.groupBy("lang").count().where(F.col("count") >= top).select("lang")
        done = materialize(done.union(least.where("least = 0").select("lang")).distinct(), _JOB, "settled")
        settled.append(found.join(done, "lang", "left_semi"))
        scored = materialize(scored.join(done, "lang", "left_anti"), _JOB, "open")
        if scored.isEmpty():
            break
        texts = texts.join(scored.select("lang").distinct(), "lang", "left_semi")
        rank *= 4
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.union, settled).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _grown(
    texts: DataFrame, pairs: DataFrame, short: DataFrame, least: DataFrame, enough: Column, hidden_percent: int
) -> DataFrame:
    """All surviving phrases that score at least their language's least score."""

    def above(phrases: DataFrame, what: str) -> DataFrame:
        return phrases.join(least, "lang").where(F.col(what) >= F.col("least")).drop("least")

    def longer(phrases: DataFrame, size: int) -> DataFrame:
        # Grown to the right if the bound allows; to the left to see whether a good phrase is hidden.
        grow, good = _table(above(phrases, "bound"), size), _table(above(phrases, "score"), size)
        return materialize(_counts(texts, size + 1, [[(0, size, grow)], [(1, size, good)]]).where(enough), _JOB, "longer")

    triples = longer(pairs, 2)
    scored = materialize(_scored(triples, short, 3), _JOB, "scored_triples")
    quads = longer(scored, 3)
    # The last three words of four may not have been grown into yet.
    ends = quads.select("lang", _without_first("phrase").alias("phrase")).distinct()
    missing = materialize(ends.join(triples, ["lang", "phrase"], "left_anti"), _JOB, "missing")
    known = short.union(triples)
    if not missing.isEmpty():
        counted = _counts(texts, 3, [[(0, 3, _table(missing, 3))]]).join(missing, ["lang", "phrase"], "left_semi")
        known = known.union(materialize(counted.select("lang", "phrase", "a"), _JOB, "ends"))
    parts = [
        _survivors(above(pairs, "score"), triples, hidden_percent),
        _survivors(above(scored, "score"), quads, hidden_percent),
        above(_scored(quads, known, 4), "score"),
    ]
    return reduce(DataFrame.unionByName, parts)
