"""Quality rules as a short-circuit cascade, cheapest rejection first.

A rule looks at measures of a text, such as its number of words. The order of the rules never
changes which documents stay; it only decides how much work the rejected ones cost. So the
cascade times each rule on a sample, sees how many rows it rejects there, and puts the rules with
the most rejections per second first. Only built-in column functions touch the texts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.words import word_array

#: Rows on which costs and selectivity are measured, about; they come from all over the table.
SAMPLE_ROWS = 1000
#: How often a rule looks at each of them, so that its own work outweighs that of starting a job.
REPEATS = 20
Measures = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window that the text holds twice or more."""

    def covered(places: Column) -> Column:
        # Each repeated window adds the words up to the next one's start, three at most.
        steps = F.transform(places, lambda at, i: F.coalesce(F.least(F.lit(3), F.get(places, i + 1) - at), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeated(ordered: Column) -> Column:
        same = lambda e, i: F.coalesce(e["hash"] == F.get(ordered, i)["hash"], F.lit(False))
        places = F.transform(ordered, lambda e, i: F.when(same(e, i - 1) | same(e, i + 1), e["at"]))
        return _let(F.sort_array(F.filter(places, lambda at: at.isNotNull())), covered)

    def counted(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(placed), repeated))

    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(_let(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(1))), counted)).cast("long")


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at. ``words`` is the text's word array, best a column of its own."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(words),
    }


#: The two rules of plain length and repetition.
BASE_RULES = (
    Rule("short", lambda m: m["n_words"] < 50),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 5 * m["n_symbols"] > m["n_words"]),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("repeated_lines", lambda m: (m["n_dup_lines"] >= 3) & (10 * m["n_dup_lines"] > 3 * m["n_lines"])),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
)


def _with_words(documents: DataFrame, text: str) -> tuple[DataFrame, str]:
    name = "words"
    while name in documents.columns:
        name = f"_{name}"
    return documents.withColumn(name, word_array(F.col(text))), name


def cascade_order(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second on a sample, most first; rules that reject nothing there come last, cheapest first.

    What a job costs that only goes over the rows isn't a cost of the rules.
    """
    share = min(1.0, sample_rows / max(documents.count(), 1))
    sample, words = _with_words(documents.select(text).sample(share, seed=1), text)
    sample = sample.persist()
    repeated = sample.withColumn("__turn", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def timed(rejects: Column) -> tuple[int, float]:
        rejected = repeated.select(F.count_if(rejects).alias("n"))
        rejected.first()  # compiles the code, which is no cost of the rule
        began = time.perf_counter()
        return rejected.first()["n"], time.perf_counter() - began

    try:
        measures, found = text_measures(F.col(text), F.col(words)), []
        _, idle = timed(F.size(words) < F.col("__turn") - REPEATS)
        for rule in rules:
            hits, seconds = timed(rule.rejects(measures))
            cost = max(seconds - idle, 1e-4)
            found.append((-hits / cost, cost, rule))
    finally:
        sample.unpersist()
    return tuple(rule for *_, rule in sorted(found, key=lambda x: x[:2]))


def rejected_by(measures: Measures, order: tuple[Rule, ...]) -> Column:
    """The name of the first rule that rejects the text, or null. Later rules aren't computed then."""
    verdict = F
    for rule in order:
        verdict = verdict.when(rule.rejects(measures), F.lit(rule.name))
    return verdict.otherwise(F.lit(None).cast("string"))


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns as they were. A null text has no words."""
    order = cascade_order(documents, rules, text)
    return documents.where(_let(word_array(F.col(text)), lambda words: rejected_by(text_measures(F.col(text), words), order)).isNull())


def report(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document; a null text counts as an empty one."""
    order = cascade_order(documents)
    rows = documents.select("doc_id", "text", word_array(F.col("text")).alias("words"))
    rows = rows.select("doc_id", *(m.alias(name) for name, m in text_measures(F.col("text"), F.col("words")).items()))
    measures = {name: F.col(name) for name in rows.columns}
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected_by(measures, BASE_RULES).isNotNull().alias("base_failed"),
        rejected_by(measures, order).isNull().alias("kept"), rejected_by(measures, order).alias("rejected_by"))
