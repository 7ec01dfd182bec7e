"""Rules, mixing, BPE, token counts, near duplicates and the classifier on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from matchday.llm import byte_bpe, mixing, near_duplicates, quality_rules, site_quality, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, words string, size long"


def base_text(n: int, seed: int = 0) -> str:
    return " ".join(f"w{(i * 37 + seed * 1009) % 5003}" for i in range(n))


# Made up: nulls, an empty text, odd white space, a repeated row, copies, near copies and long runs.
TEXTS = {
    1: base_text(80), 2: base_text(80), 3: base_text(80).replace("w37 ", "changed "), 4: None, 5: "", 6: " \t\n", 7: "a a a a a a a b c",
    8: "Same line\nsame line\n\nSame line\n # $", 9: base_text(300, 5), 10: "one two", 11: "One two", 12: "x" * 5000, 13: " " * 9000 + "end <|endoftext|> é ß 12's",
}
ROWS = [(i, t, "en", "ab"[i % 2] if i % 5 else None, "clash", 1) for i, t in TEXTS.items()] + [(9, TEXTS[9], "en", "b", "clash", 1)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


def test_rule_measures(documents, no_documents):
    rows = quality_rules.report(documents).collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    kept = quality_rules.keep_good(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in rows if r.kept) == [1, 2, 3, 9, 9]
    assert quality_rules.keep_good(no_documents).count() == 0


def test_rules_are_ordered_by_what_they_cost_and_reject(spark):
    # Made-up texts: bad ones come last in the table, and a costly rule finds the same ones as a cheap one.
    rows = [(i, base_text(400, i) if i < 2000 else "$ " * 400) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    rules = (quality_rules.Rule("nothing", lambda m: m["n_words"] < 0),
             quality_rules.Rule("costly", lambda m: (m["n_repeat_words"] > 300) & (m["n_symbols"] > 300)),
             quality_rules.Rule("cheap", lambda m: m["n_symbols"] > 300))
    assert [r.name for r in quality_rules.cascade_order(frame, rules)] == ["cheap", "costly", "nothing"]


def test_mix_meets_its_targets(spark, no_documents):
    rows = [(i, base_text(5 + i % 11), "en", f"s{i % 4}" if i % 3 else None, "", 0) for i in range(600)]
    frame = spark.createDataFrame(rows, COLUMNS)
    report = mixing.mix_report(frame).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in report:
        assert r.size == 5 + r.doc_id % 11 and r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sizes.total())
    assert all(abs(taken[s] - target[s]) <= 16 and target[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    mixed = mixing.mix(frame)
    assert mixed.columns == frame.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.taken // r.size for r in report if r.taken})
    assert mixing.mix(no_documents).count() == 0 and mixing.mix_report(no_documents).count() == 0


def test_bpe_and_token_counts_equal_the_libraries(documents, no_documents):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks, vocabulary = byte_bpe.encoding(os.path.join(folder, byte_bpe.RANKS)), Tokenizer.from_file(os.path.join(folder, token_counts.VOCABULARY))
    for r in byte_bpe.round_trip_digests(documents).collect():
        text = TEXTS[r.doc_id] or ""
        ids = ranks.encode_ordinary(text)
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    for r in token_counts.length_report(documents).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(vocabulary.encode(text, add_special_tokens=False).ids))
    assert byte_bpe.round_trip_digests(no_documents).count() == token_counts.length_report(no_documents).count() == 0


def test_near_duplicates(documents, no_documents):
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_components(documents).collect()}
    assert {(i, c) for i, _, c, _ in found} == {(i, {2: 1, 3: 1, 11: 10}.get(i, i)) for i in TEXTS}
    assert {i: n for i, n, *_ in found}[4] == 0 and {i: n for i, n, *_ in found}[10] == 1
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9, 9, 10, 12, 13]
    assert near_duplicates.drop_near_duplicates(no_documents).count() == 0


def test_classifier_on_held_out_documents(spark, no_documents):
    # Made-up documents: good ones have varied words, bad ones repeat a marked word.
    rows = [(i, base_text(60, i) if i % 3 else "SPAM$$ " * 60, "en", f"s{i % 5}", "", 0) for i in range(300)]
    frame = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)], "doc_id long, quality int")
    assert {r.doc_id for r in site_quality.keep_good(frame, labels).collect()} == {i for i in range(300) if i % 3}
    assert all(r.kept == (r.doc_id % 3 > 0) for r in site_quality.quality_report(frame, labels).collect())
    assert site_quality.keep_good(frame, labels.limit(0)).count() == 300
    assert site_quality.quality_report(no_documents, labels).count() == 0


def test_altered_copies_fall_together_as_in_a_full_comparison(spark):
    # Made-up copies of one text, some too different from it to be linked with it, only with each other.
    draw = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = [base] + [[draw.choice("xyz") if draw.random() < 0.03 else w for w in base] for _ in range(150)]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    parts = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((parts[a], parts[b]))
                parts = [low if p == high else p for p in parts]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(documents).collect()}
    assert found == dict(enumerate(parts))
    assert 1 < len(set(parts)) < len(parts)
