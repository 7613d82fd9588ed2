"""Secrets in texts: fixed patterns, and strings that look drawn at random.

The patterns mark assignments, access keys and long hexadecimal runs. Two character Markov models,
one of random strings and one of ordinary identifiers, judge all other long tokens by their
log-likelihood ratio. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = ("(?i)((?:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?)([A-Za-z0-9+/_.=-]+)")
_TOKEN = "(?<![A-Za-z0-9+/_-])()([A-Za-z0-9+/_-]{16,}={0,2})"
#: Kind, pattern of a prefix and a value, and the least length of the value.
PATTERNS = (("assign", _ASSIGN, 6), ("access", "()(AKIA[A-Z0-9]{16,})", 20), ("hex", "()([0-9a-f]{24,})", 24))

#: The characters that the models tell apart; all others share the last place.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-="
#: Documents from which the models learn (a random sample of about this size).
SAMPLE_DOCUMENTS = 5000
#: Least log-likelihood ratio in favour of a random string.
MIN_RATIO = 12.0


def _found(text: Column, kind: str, pattern: str, least: int) -> Column:
    """Spans of one pattern in ``text``, which holds none of the characters 1 to 3.

    The matches are marked in the text itself; the lengths of the parts between the marks, in code
    points, then give every position.
    """
    marked = F.regexp_replace(text, F.lit(pattern), F.lit("\u0001$1\u0002$2\u0003"))
    empty = F.array().cast("array<struct<start:int,end:int,rank:int,value:string>>")

    def step(state: Column, part: Column) -> Column:
        prefix, rest = F.substring_index(part, "\u0002", 1), F.substring_index(part, "\u0002", -1)
        value = F.substring_index(rest, "\u0003", 1)
        end = state["at"] + F.length(prefix) + F.length(value)
        span = F.struct(state["at"].alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("rank"), value.alias("value"))
        return F.struct((state["at"] + F.length(part) - 2).alias("at"),
                        F.when(F.length(value) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def spans(parts: Column) -> Column:
        start = F.struct(F.length(parts[0]).alias("at"), empty.alias("spans"))
        return F.aggregate(F.slice(parts, 2, F.size(parts)), start, step)["spans"]

    parts = F.transform(F.array(marked), lambda m: F.when(F.instr(m, "\u0001") > 0, spans(F.split(m, "\u0001"))).otherwise(empty))
    return parts[0]


def _plain(text: Column) -> Column:
    """``text`` without the three marking characters; others of the same length take their place."""
    text = F.coalesce(text, F.lit(""))
    odd = F.contains(text, F.lit("\u0001")) | F.contains(text, F.lit("\u0002")) | F.contains(text, F.lit("\u0003"))
    return F.when(odd, F.regexp_replace(text, "[\\x01-\\x03]", "\u0004")).otherwise(text)


def _codes(token: Column) -> Column:
    """The places of the token's characters in the alphabet."""
    return F.transform(F.split(token, ""), lambda c: F.when(F.instr(F.lit(ALPHABET), c) > 0, F.instr(F.lit(ALPHABET), c) - 1).otherwise(len(ALPHABET)))


def labelled_strings(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings that train the models: (value, is_random).

    The values that the fixed patterns find in a sample are random strings; the sample's words
    that consist of letters, as written and in capitals, are ordinary identifiers.
    """
    total = docs.count()
    text = docs.select(_plain(F.col("text")).alias("text"))
    text = text.sample(sample_documents / total, seed=7) if total > sample_documents else text
    random = text.select(F.explode(F.concat(*[_found(F.col("text"), *p) for p in PATTERNS])).alias("s")).select(
        F.col("s.value").alias("value"), F.lit(True).alias("is_random"))
    words = text.select(F.explode(F.regexp_extract_all("text", F.lit("\\b([A-Za-z]?[a-z]{4,}(?:_[a-z]+)*)\\b"), F.lit(1))).alias("value"))
    words = words.select(F.explode(F.array("value", F.upper("value"))).alias("value"), F.lit(False).alias("is_random"))
    return random.unionByName(words)


def train_ratio(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random over ordinary, as one flat table.

    Pairs are counted in Spark; what reaches the driver is at most one row for each pair and class.
    The model of random strings starts from equal chances for all characters, so it also knows
    alphabets that the sample lacks.
    """
    n = len(ALPHABET) + 1
    pairs = strings.select("is_random", _codes(F.col("value")).alias("c")).filter(F.size("c") > 1).select(
        "is_random", F.explode(F.transform(F.slice("c", 1, F.size("c") - 1), lambda a, i: a * n + F.get("c", i + 1))).alias("pair"))
    counts = {(r[0], r[1]): r[2] for r in pairs.groupBy("is_random", "pair").count().collect()}
    table = []
    for a in range(n):
        rows = {kind: [counts.get((kind, a * n + b), 0) for b in range(n)] for kind in (True, False)}
        prior = {True: 20.0, False: 0.05}
        sums = {kind: sum(rows[kind]) + n * prior[kind] for kind in rows}
        table += [math.log((rows[True][b] + prior[True]) / sums[True]) - math.log((rows[False][b] + prior[False]) / sums[False]) for b in range(n)]
    return table


def _ratio(token: Column, table: Column) -> Column:
    n = len(ALPHABET) + 1
    return F.transform(F.array(_codes(token)), lambda c: F.aggregate(
        F.sequence(F.lit(1), F.size(c) - 1), F.lit(0.0), lambda total, i: total + F.get(table, F.get(c, i - 1) * n + F.get(c, i))))[0]


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add ``secrets`` to ``docs``: spans (start, end, rank of the kind in ``KINDS``, value) by start, then kind.

    Positions are code points, the end exclusive; an assignment's span covers its name too. A null
    text has no secrets. Tokens of 16 characters or more that overlap no pattern and whose ratio
    reaches ``min_ratio`` are added as ``random``.
    """
    ratios = ratios or train_ratio(labelled_strings(docs))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    rows = docs.withColumn("_plain", _plain(F.col("text")))
    rows = rows.withColumn("_base", F.concat(*[_found(F.col("_plain"), *p) for p in PATTERNS]))
    rows = rows.withColumn("_tokens", _found(F.col("_plain"), "random", _TOKEN, 16))
    extra = F.filter("_tokens", lambda t: ~F.exists("_base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
                     & (_ratio(t["value"], table) >= min_ratio))
    return rows.withColumn("secrets", F.sort_array(F.concat("_base", extra))).drop("_plain", "_base", "_tokens")


def redact(docs: DataFrame, ratios: list[float] | None = None, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; all other text, columns and rows stay."""
    found = find_secrets(docs.select("*"), ratios)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate("secrets", start, lambda s, x: F.when(x["start"] < s["at"], F.struct(
        F.greatest(s["at"], x["end"]).alias("at"), s["out"].alias("out"))).otherwise(F.struct(
            x["end"].alias("at"), F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, x["start"] - s["at"]), F.lit(mark)).alias("out"))))
    whole = F.transform(F.array(done), lambda d: F.concat(d["out"], F.substring(F.col("text"), d["at"] + 1, F.length("text"))))[0]
    return found.withColumn("text", F.when(F.size("secrets") > 0, whole).otherwise(F.col("text"))).select(*[f"`{c}`" for c in docs.columns])
