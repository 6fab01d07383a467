"""Quality rules for documents, and a line labeller that tells content from boilerplate.

The base rules count words, symbols, repeated lines and repeated five-word runs. A
document that passes them is judged by a linear-chain conditional random field: it
labels each line as content or boilerplate by what the line looks like and by its
neighbours, and the share of words in content lines decides whether the document stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5

#: The labeller learns from at most so many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 2000
#: From each it takes at most so many lines, the first ones.
LINES_PER_DOCUMENT = 256
#: The chain is cut in pieces of so many lines for training.
TRAINING_LINES = 64

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur more than once in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), "i8", len(words))
    # A window's name is a number in base len(number); long ones are renamed to fit 63 bits.
    names, size = ids[:n], len(number)
    for k in range(1, window):
        if size * len(number) >= 1 << 63:
            names, size = np.unique(names, return_inverse=True)[1].astype("i8"), n
        names, size = names * len(number) + ids[k : k + n], size * len(number)
    ordered = np.sort(names)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(names, twice))
    borders = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(borders)))


def line_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features and number of words of each line that has a word."""
    rows, seen = [], set()
    for line in lines:
        words = line.split()
        if not words:
            continue
        n = len(words)
        marks = sum(map(line.count, SYMBOLS))
        rows.append(
            (
                1.0,
                min(marks / n, 1.0),
                float(line.isupper()),
                min(line.count("!") / n, 1.0),
                1.0 - len(set(words)) / n,
                float(n < 4),
                float(line[-1] in ".?!"),
                float(line in seen),
                min(len(line) / n / 20, 1.0),
                n,
            )
        )
        seen.add(line)
    table = np.array(rows, "f8").reshape(-1, 10)
    return table[:, :9], table[:, 9]


@dataclass(frozen=True)
class LineModel:
    """Weights of a linear-chain conditional random field over two labels, 1 being boilerplate."""

    weights: tuple[float, ...]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, features: np.ndarray) -> list[int]:
        """The likeliest labels of a document's lines, by Viterbi decoding."""
        (stay0, to1), (to0, stay1) = self.moves
        scores, steps = (features @ np.array(self.weights)).tolist(), []
        if not scores:
            return []
        content, boilerplate = 0.0, scores[0]
        for score in scores[1:]:
            from0 = content + stay0 >= boilerplate + to0
            from1 = content + to1 > boilerplate + stay1
            steps.append((0 if from0 else 1, 0 if from1 else 1))
            content, boilerplate = (
                content + stay0 if from0 else boilerplate + to0,
                (content + to1 if from1 else boilerplate + stay1) + score,
            )
        label = int(boilerplate > content)
        found = [label]
        for step in reversed(steps):
            label = step[label]
            found.append(label)
        return found[::-1]


def fit_lines(chains: np.ndarray, labels: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> LineModel:
    """Fits the field by gradient ascent on the likelihood of ``labels``.

    ``chains`` is (chain, line, feature), ``labels`` (chain, line).
    """
    count, length, width = chains.shape
    weights, moves = np.zeros(width), np.zeros((2, 2))
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    speed = [np.zeros(width), np.zeros((2, 2))]
    for _ in range(rounds):
        node = np.zeros((length, count, 2))
        node[:, :, 1] = (chains @ weights).T
        ahead, back = node.copy(), np.zeros_like(node)
        for t in range(1, length):
            ahead[t] += np.logaddexp(ahead[t - 1][:, :1] + moves[0], ahead[t - 1][:, 1:] + moves[1])
        for t in range(length - 2, -1, -1):
            after = node[t + 1] + back[t + 1]
            back[t] = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
        total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
        likely = np.exp(ahead[:, :, 1] + back[:, :, 1] - total).T
        joint = np.exp(
            ahead[:-1, :, :, None] + moves + (node + back)[1:, :, None, :] - total[:, None, None]
        ).sum((0, 1))
        slopes = (
            np.einsum("cl,clf->f", labels - likely, chains) / labels.size - penalty * weights,
            (pairs - joint) / labels.size - penalty * moves,
        )
        for value, run, slope in zip((weights, moves), speed, slopes, strict=True):
            run *= 0.9
            run += slope
            value += 2.0 * run
    return LineModel(tuple(weights.tolist()), tuple(map(tuple, moves.tolist())))


def train_line_model(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """Learns the labeller from documents labelled good (``quality`` 1) or bad (0).

    Lines take their document's label. The sampled documents stand one after
    another in one long chain, so that changes between labels occur in it. Only
    the features of their lines reach the driver. None if either label is missing.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(limit)
    )

    def features(batches):
        for batch in batches:
            for text, quality in zip(batch["text"], batch["quality"], strict=True):
                rows = line_features(text.split("\n"))[0]
                yield pd.DataFrame({"quality": [quality], "rows": [rows[:LINES_PER_DOCUMENT].tobytes()]})

    found = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most `limit` rows
        .select("doc_id", "text", "quality")
        .mapInPandas(features, "quality int, rows binary")
        .toPandas()
    )
    if found["quality"].nunique() < 2:
        return None
    found = found.sort_values("rows", key=lambda rows: rows.map(zlib.crc32), kind="stable")
    parts = [np.frombuffer(r, "f8").reshape(-1, 9) for r in found["rows"]]
    chain = np.concatenate(parts)
    marks = np.repeat(1 - found["quality"].to_numpy(), [len(p) for p in parts])
    length = min(TRAINING_LINES, len(chain))
    whole = len(chain) // length * length
    return fit_lines(chain[:whole].reshape(-1, length, 9), marks[:whole].reshape(-1, length))


def judge(text: str | None, model: LineModel | None) -> tuple:
    """The counts and verdict for one text, in the order of ``RESULT``."""
    text = text or ""
    words = text.encode().split()  # on ASCII white space only
    n = len(words)
    repeated = repeated_words(words)
    lines = text.split("\n")
    with_word = [line for line in lines if line.strip(SPACE)]
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    share = None
    if not failed and model is not None:
        features, sizes = line_features(lines)
        if len(sizes):
            share = float(sizes[np.array(model.labels(features)) == 0].sum() / sizes.sum())
    return (
        n,
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(with_word) - len(set(with_word)),
        repeated,
        failed,
        share,
        not failed and (share is None or share >= MIN_CONTENT_SHARE),
    )


def quality(model: LineModel | None) -> Callable[[Column], Column]:
    """A column function from text to the struct ``RESULT``.

    Null is the empty text, which fails for want of words. Without a model the
    base rules decide alone.
    """

    @F.pandas_udf(RESULT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pd.DataFrame([judge(text, model) for text in texts], columns=names)

    return judged


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's counts and verdict; repeated rows are judged each."""
    rules = quality(train_line_model(docs, labels))
    return docs.select("doc_id", rules(F.col("text")).alias("q")).select("doc_id", "q.*")


def good_documents(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    ``labelled`` holds the texts that ``labels`` speaks of, by default ``docs``.
    """
    rules = quality(train_line_model(docs if labelled is None else labelled, labels))
    return docs.where(rules(F.col("text"))["kept"])
