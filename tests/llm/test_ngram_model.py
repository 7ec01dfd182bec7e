"""The word-pair model against a plain dictionary version."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from matchday.llm import ngram_model

# Made-up texts, with odd white space, repeated rows, a null and an empty one.
TEXTS = ["a b a b c", "b a a", "A b  c\n\td", None, "", "a b a b c", "e f g h e f", "é É e", "\x0b ", "x y z x y q"]


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "</s>"]


def plain_model(texts: list[str | None], copies: list[int] | None = None):
    """p(word | word before) as a function, by the textbook formulas."""
    pairs = Counter()
    for t, n in zip(texts, copies or [1] * len(texts)):
        for pair in zip(["<s>", *tokens(t)], tokens(t)):
            pairs[pair] += n
    before = Counter(w for _, w in pairs)
    of = lambda counts: ngram_model.discounts(tuple(sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)))
    off = lambda c, d: d[min(c, 3) - 1] if c else 0.0
    d2, d1, after = of(pairs), of(before), defaultdict(list)
    for (u, _), c in pairs.items():
        after[u].append(c)
    rest1 = sum(off(c, d1) for c in before.values()) / len(pairs)

    def p(u: str, w: str) -> float:
        below = (before[w] - off(before[w], d1)) / len(pairs) + rest1 / (len(before) + 1)
        if u not in after:
            return below
        total = sum(after[u])
        return (pairs[u, w] - off(pairs[u, w], d2)) / total + sum(off(c, d2) for c in after[u]) / total * below

    return p, before


def test_scores_equal_a_plain_model(spark):
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    model = ngram_model.fit(frame)
    queries = [*TEXTS, "unseen a b unseen unseen", "c a"]
    rows = ngram_model.score(model, spark.createDataFrame(list(enumerate(queries)), "doc_id long, text string")).collect()
    p, _ = plain_model(TEXTS)
    counts = Counter(w for t in TEXTS for w in tokens(t))
    n, v = counts.total(), len(counts)
    assert len(rows) == len(queries) and model.n_tokens == n and model.n_words == v
    for r in rows:
        words = tokens(queries[r.doc_id])
        assert r.n_tokens == len(words) and r.n_known == sum(w in counts for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert r.score == pytest.approx(sum(math.log10(p(u, w)) for u, w in zip(["<s>", *words], words)))


def test_counts_beyond_32_bits(spark):
    # Made-up numbers of copies: some pairs occur billions of times, others once.
    copies = [5_000_000_000 if i % 3 == 0 else 1 for i in range(len(TEXTS))]
    frame = spark.createDataFrame(list(zip(TEXTS, copies)), "text string, n long").repartition(3)
    model = ngram_model.fit(frame, copies="n")
    p, _ = plain_model(TEXTS, copies)
    assert model.n_tokens == sum(n * len(tokens(t)) for t, n in zip(TEXTS, copies))
    for r in ngram_model.score(model, spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).collect():
        words = tokens(TEXTS[r.doc_id])
        assert r.score == pytest.approx(sum(math.log10(p(u, w)) for u, w in zip(["<s>", *words], words)))


def test_too_many_distinct_words_fail(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "MOST_WORDS", 5)
    with pytest.raises(ValueError, match="distinct words"):
        ngram_model.fit(spark.createDataFrame([(t,) for t in TEXTS], "text string"))


def test_held_out_documents_are_those_of_the_checksum(spark):
    # Made-up ids; the held-out ones take no part in the counts.
    frame = spark.createDataFrame([(i, f"word{i} and more") for i in range(40)], "doc_id long, text string")
    rows = ngram_model.score_corpus(frame).collect()
    held_out = {i for i in range(40) if zlib.crc32(str(i).encode()) % 5 == 1}
    assert {r.doc_id for r in rows if r.held_out} == held_out
    assert {r.train_tokens for r in rows} == {4 * (40 - len(held_out))}


def test_probabilities_add_up_to_one():
    p, before = plain_model(TEXTS)
    for u in ("<s>", "a", "x", "unseen"):
        assert sum(p(u, w) for w in before) + p(u, "never seen") == pytest.approx(1)


def test_corpus_scores_beat_word_counts_on_unseen_texts(spark):
    # Made-up sentences from a small grammar: what follows depends on the word before.
    ring = [f"w{i}" for i in range(40)]
    texts = [(i, " ".join(ring[(i * 7 + k) % 40] for k in range(30))) for i in range(200)]
    rows = ngram_model.score_corpus(spark.createDataFrame(texts, "doc_id long, text string")).where("held_out").collect()
    assert rows and sum(r.score for r in rows) > 0.3 * sum(r.base_score for r in rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, score string")
    assert ngram_model.score_corpus(empty).collect() == []
    model = ngram_model.fit(empty)
    assert ngram_model.score(model, spark.createDataFrame([(1, "a")], "doc_id long, text string")).first().score == 0
