"""Quality rules for documents, tried in the order that rejects most for the least work.

Every rule is a DataFrame expression over one measure of the text. A bounded sample shows what each
rule costs and how many documents it rejects; the rules then form one short-circuit cascade, so a
document that an early rule rejects never pays for a later one.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored

SPACES = "[\\x20\\x09-\\x0D]+"

#: Documents in the sample that orders the rules. The order never changes a verdict.
SAMPLE_DOCUMENTS = 2000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, whatever number of times ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(text: Column, words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda p: _let(
            F.sort_array(F.transform(F.filter(p, lambda e, k: (
                (F.get(p, k - 1)["h"].eqNullSafe(e["h"])) | (F.get(p, k + 1)["h"].eqNullSafe(e["h"])))), lambda e: e["i"])),
            lambda at: F.aggregate(F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
                                   F.lit(0), lambda total, n: total + n)))

    return F.when(F.size(words) < 4, 0).otherwise(_let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))))


def _repeated_lines(text: Column, words: Column) -> Column:
    return _let(F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


#: Measures of a text, as expressions over the text and its array of words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": _repeated_words,
    "n_capital_words": lambda text, words: F.size(F.filter(words, lambda w: w.rlike("^[^a-z]*[A-Z]{2}[^a-z]*$"))),
    "n_lines": lambda text, words: F.size(F.split(text, "\n")),
}

#: Each rule rejects a document: the measures it reads, and its condition on them.
RULES: dict[str, tuple[tuple[str, ...], Callable[..., Column]]] = {
    "short": (("n_words",), lambda words: words < 50),
    "repetitive": (("n_repeat_words", "n_words"), lambda repeated, words: repeated * 100 > words * 50),
    "symbols": (("n_symbols", "n_words"), lambda symbols, words: symbols * 100 > words * 20),
    "word_length": (("word_chars", "n_words"), lambda chars, words: (chars < words * 2) | (chars > words * 20)),
    "repeated_lines": (("n_dup_lines", "n_lines"), lambda repeated, lines: repeated * 100 > lines * 50),
    "capitals": (("n_capital_words", "n_words"), lambda capitals, words: capitals * 100 > words * 60),
}

BASE_RULES = ("short", "repetitive")


def _words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, SPACES), "")


def _condition(rule: str, measure: Callable[[str], Column]) -> Column:
    reads, rejects = RULES[rule]
    return rejects(*map(measure, reads))


def _first_rejection(order: list[str], measure: Callable[[str], Column]) -> Column:
    verdict = F.when(_condition(order[0], measure), F.lit(order[0]))
    for rule in order[1:]:
        verdict = verdict.when(_condition(rule, measure), F.lit(rule))
    return verdict


def _of_text(body: Callable[[Callable[[str], Column]], Column]) -> Column:
    """``body`` of the measures of ``text``: each is computed where ``body`` needs it, the words only once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return _let(text, lambda t: _let(_words(t), lambda w: body(lambda name: MEASURES[name](t, w))))


def rule_order(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The rules by rejected documents per second of work on a sample, best first."""
    total = docs.count()
    sample = docs.select("text")
    sample = stored(sample.sample(sample_documents / total, seed=1) if total > sample_documents else sample)
    worth = {}
    for rule in RULES:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(_of_text(lambda measure, rule=rule: _condition(rule, measure)))).first()[0]
        worth[rule] = rejected / (time.perf_counter() - start)
    return sorted(RULES, key=lambda rule: -worth[rule])


def judge(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Add the measures of every text, ``base_failed`` and ``kept`` to the rows of ``docs``.

    A null text counts as empty; it has no words and is therefore rejected as short. Columns of
    ``docs`` named like a measure are replaced; all other columns pass through.
    """
    order = order or rule_order(docs)
    shown = [m for m in MEASURES if m not in ("n_capital_words", "n_lines")]
    measures = _of_text(lambda measure: F.struct(*[measure(m).cast("long").alias(m) for m in MEASURES]))
    own = [c for c in docs.columns if c not in (*shown, "base_failed", "kept")]
    rows = docs.select(*[f"`{c}`" for c in own], measures.alias("_measures"))
    measure = lambda name: F.col(f"_measures.{name}")
    failed = _condition(BASE_RULES[0], measure) | _condition(BASE_RULES[1], measure)
    return rows.select(*[f"`{c}`" for c in own], *map(measure, shown), failed.alias("base_failed"),
                       _first_rejection(order, measure).isNull().alias("kept"))


def keep_good(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged; null and empty texts are rejected as short."""
    order = order or rule_order(docs)
    return docs.filter(_of_text(lambda measure: _first_rejection(order, measure).isNull()))
