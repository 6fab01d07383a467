"""Secrets in texts: known shapes, and strings that pass tests of randomness.

Three shapes are always reported: values assigned to names such as ``password``,
access key ids, and long runs of hexadecimal digits. Other long tokens are put to a
battery of tests. Their encoding is inferred (hexadecimal, base32, base64), and a
chi-squared test of uniform symbols, a runs test and a serial-correlation test ask
whether they look like random draws from its alphabet. What passes is reported if
ordinary text of that length would hardly repeat so few symbols; since longer strings
give stronger evidence, short ones need more of it, and the threshold is set over all
candidates at once so that the expected share of false reports stays below a limit.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import materialize

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Patterns by kind, in the order in which spans with one start are listed.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{16,}",
    "random": r"[A-Za-z0-9+/_-]{20,}",
}
MIN_ASSIGNED = 12
MIN_ACCESS = 18

HEX, BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

#: The chance that two symbols of ordinary text are equal, and that three are.
TEXT_PAIR, TEXT_TRIPLE = 0.066, 0.0056
#: A test speaks against randomness below this chance.
TEST_LEVEL = 0.001
#: The largest expected share of ordinary strings among those reported.
FALSE_DISCOVERIES = 0.01
#: Evidence, -log10 of a chance, is counted in steps of 1/20 up to 300.
STEPS, MOST_STEPS = 20, 6000


def _pieces(text: Column, kind: str) -> Column:
    """The matches of a kind, each with the length of the text before it since the last."""
    pattern = PATTERNS[kind]
    found = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), match.alias("match")),
    )
    return F.when(text.rlike(pattern), F.transform(found, lambda m, i: m.withField("nth", i))).otherwise(
        F.array().cast("array<struct<kind:string,gap:int,match:string,nth:int>>")
    )


def _upper_tail(z: Column) -> Column:
    """The chance that a standard normal value is larger, by a logistic approximation."""
    z = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _symbols(token: Column) -> dict[str, Column]:
    """For a token: its symbols as places in its inferred alphabet, that alphabet's size, its length."""
    symbols = F.translate(token, "-_", "+/")
    is_hex = F.lower(symbols).rlike("^[0-9a-f]+$")
    is_base32 = symbols.rlike("^[A-Z2-7]+$")
    alphabet = F.when(is_hex, HEX).when(is_base32, BASE32).otherwise(BASE64)
    size = F.length(alphabet).cast("double")
    symbols = F.when(is_hex, F.lower(symbols)).otherwise(symbols)
    n = F.length(symbols).cast("double")
    codes = F.transform(F.split(symbols, ""), lambda c: F.instr(alphabet, c).cast("double"))
    return {"codes": codes, "size": size, "n": n}


def _with_tests(spans: DataFrame) -> DataFrame:
    """Adds ``evidence`` to candidates that pass the battery; null for all other rows."""
    token = F.when(
        (F.col("kind") == "random") & F.col("match").rlike("[0-9]") & F.col("match").rlike("[A-Za-z]"), F.col("match")
    )
    df = spans.withColumns(_symbols(token))
    counts = F.transform(
        F.array_distinct("codes"), lambda code: F.size(F.filter("codes", lambda x: x == code)).cast("double")
    )
    middle = (F.col("size") + 1) / 2
    after = F.slice("codes", F.lit(2), F.greatest(F.size("codes") - 1, F.lit(0)))
    before = F.slice("codes", F.lit(1), F.greatest(F.size("codes") - 1, F.lit(0)))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    df = df.withColumns(
        {
            "squares": total(F.transform(counts, lambda c: c * c)),
            "runs": 1 + total(F.zip_with(before, after, lambda a, b: F.when((a < middle) != (b < middle), 1.0).otherwise(0.0))),
            "serial": total(F.zip_with(before, after, lambda a, b: (a - middle) * (b - middle))),
        }
    )
    n, size = F.col("n"), F.col("size")
    chi = F.col("squares") * size / n - n
    variance = (size * size - 1) / 12
    tests = [
        (chi - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n),
        (F.col("runs") - 1 - (n - 1) / 2) / F.sqrt((n - 1) / 4),
        F.col("serial") / (variance * F.sqrt(n - 1)),
    ]
    passes = F.lit(True)
    for z in tests:
        passes = passes & (2 * _upper_tail(F.abs(z)) >= TEST_LEVEL)
    pairs = n * (n - 1) / 2
    triples = pairs * (n - 2) / 3
    equal = (F.col("squares") - n) / 2
    spread = F.sqrt(pairs * TEXT_PAIR * (1 - TEXT_PAIR) + 6 * triples * (TEXT_TRIPLE - TEXT_PAIR**2))
    ordinary = _upper_tail((pairs * TEXT_PAIR - equal) / spread)
    # A place of ordinary text holds a digit with a chance of a tenth at most. So k of n places do
    # with a chance below (n over k) / 10^k, and (n over k) is at most (e n / k)^k.
    digits = F.length(F.regexp_replace("match", "[^0-9]", ""))
    rare = digits * (1 - F.log10(math.e * n / digits))
    evidence = -F.log10(ordinary) + F.greatest(rare, F.lit(0.0))
    return df.withColumn("evidence", F.when(passes, evidence)).drop(
        "codes", "size", "n", "squares", "runs", "serial"
    )


def _threshold(spans: DataFrame) -> DataFrame:
    """One row: the least evidence at which false reports stay below the limit.

    Benjamini and Hochberg's rule over all candidates, on counts by step of evidence.
    """
    steps = (
        spans.where("evidence is not null")
        .groupBy(F.least(F.floor(F.col("evidence") * STEPS), F.lit(MOST_STEPS)).alias("step"))
        .agg(F.count(F.lit(1)).alias("found"))
    )
    # At most MOST_STEPS + 1 rows come to these windows.
    down = steps.withColumns(
        {
            "reported": F.sum("found").over(Window.orderBy(F.desc("step"))),
            "all": F.sum("found").over(Window.partitionBy()),
        }
    )
    holds = -F.col("step") / STEPS <= F.log10(F.lit(FALSE_DISCOVERIES) * F.col("reported") / F.col("all"))
    return down.agg(F.coalesce(F.min(F.when(holds, F.col("step") / STEPS)), F.lit(math.inf)).alias("least"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """All spans found in ``text``, one row each, and one row without a span for
    each document that has none: row, doc_id, kind, start, end (code points, end exclusive).

    ``row`` tells rows of the input apart, so repeated or null ids do no harm. A
    null text is empty. The spans are written once to the shared folder, since the
    threshold depends on all of them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    pieces = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")).select(
        "row", "doc_id", F.explode_outer(F.concat(*[_pieces(F.col("text"), kind) for kind in PATTERNS])).alias("m")
    )
    before = Window.partitionBy("row", "m.kind").orderBy("m.nth")
    end = F.sum(F.col("m.gap") + F.coalesce(F.length("m.match"), F.lit(0))).over(before)
    spans = pieces.select("row", "doc_id", "m.kind", "m.match", end.alias("end")).where(
        F.col("kind").isNull()
        | F.col("match").isNull()
        | F.when(F.col("kind") == "assign", F.length(F.regexp_extract("match", ASSIGN, 2)) >= MIN_ASSIGNED)
        .when(F.col("kind") == "access", F.length("match") >= MIN_ACCESS)
        .otherwise(True)
    )
    spans = spans.withColumn("start", F.col("end") - F.length("match"))
    tested = materialize(_with_tests(spans).drop("match"), "secret_spans")
    # one row
    kept = tested.crossJoin(F.broadcast(_threshold(tested)))
    real = F.col("start").isNotNull() & ((F.col("kind") != "random") | F.coalesce(F.col("evidence") >= F.col("least"), F.lit(False)))
    return kept.select("row", "doc_id", *[F.when(real, F.col(c)).alias(c) for c in ("kind", "start", "end")])


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and spans by document, as text ``kind:start:end`` by start."""
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "kind", "end")
    spans = secret_spans(docs).groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("found")
    )
    base = F.filter("found", lambda s: s["kind"] != "random")
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        count("random"),
    )
