"""Fingerprints, ranked search and spelling variants against plain versions on made-up texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from matchday.llm import fingerprints, ranked_search, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, bits long, component string, word string, n double, rank int, score string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Made up: varied texts, copies with a changed word, and odd ones."""
    draw = random.Random(11)
    words = ["".join(draw.choice("aeinrstÉé") for _ in range(draw.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(draw.choice(words[: draw.choice((10, 300))]) for _ in range(draw.randint(1, 90))) for _ in range(150)]
    texts += [re.sub(r"^\S+", "Changed", t) for t in texts[::3]] + texts[::10]
    texts += [None, "", " \n\t", "one", "One", "one two", "ÄÖ x×y 12's a_b", "word " * 5000, "x" * 3000, "x" * 3000 + "   y"]
    return [*enumerate(texts), (9, texts[9]), (None, texts[0]), (None, "nothing like it anywhere")]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "clash", "clash", 1.0, 1, "clash") for i, t in texts], COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(values: list[int]) -> dict[int, int]:
    """The smallest value that each can reach in steps of two differing bits at most."""
    part = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2 and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {v: low if p == high else p for v, p in part.items()}
    return part


def test_fingerprint_components(texts, documents, no_documents):
    prints = [(i, plain_fingerprint(t)) for i, t in texts]
    part = linked(sorted({p for _, p in prints}))
    least = {}
    for i, p in prints:
        if i is not None:
            least[part[p]] = min(i, least.get(part[p], i))
    expected = Counter((i, f"{p:016x}", least.get(part[p])) for i, p in prints)
    assert Counter(map(tuple, fingerprints.fingerprint_components(documents).collect())) == expected
    assert any(least.get(part[p]) not in (i, None) and plain_fingerprint(texts[least[part[p]]][1]) != p for i, p in prints)
    assert fingerprints.fingerprint_components(no_documents).count() == 0


def test_masks_leave_out_any_two_positions():
    masks = fingerprints.covering_masks()
    assert len(masks) == 7
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a in range(64) for b in range(64))


@pytest.mark.parametrize("small", [2, 32])
def test_links_join_what_a_full_comparison_joins(spark, monkeypatch, small):
    # Made-up fingerprints round a few centres, so that some buckets are full and some pairs are just too far apart.
    monkeypatch.setattr(fingerprints, "SMALL_BUCKET", small)
    draw = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(5):
        centre = draw.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for _ in range(80)}
    rows = spark.createDataFrame([(fingerprints._signed(v),) for v in values], "bits long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprints.close_links(rows).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    part = {v: v for v in values}
    for a, b in links:
        low, high = sorted((part[a], part[b]))
        part = {v: low if p == high else p for v, p in part.items()}
    assert part == linked(sorted(values)) and len(set(part.values())) < len(part)


def plain_ranking(texts, items, best):
    terms = [Counter(TERM.findall((t or "").translate(LOWER))) for _, t in texts]
    total, length = sum(map(bool, terms)), sum(c.total() for c in terms)
    out = []
    for item in {i for i, _ in items}:
        scores = []
        for (doc, _), own in zip(texts, terms):
            m, score = 50 + 50 * own.total() * total // length, 0
            for term in set(TERM.findall(" ".join(t or "" for i, t in items if i == item).translate(LOWER))):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in c for c in terms) + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc is None, doc))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(scores[:best], 1)]
    return Counter(out)


@pytest.mark.parametrize(("best", "block", "at_once"), [(50, 1 << 23, 5000), (3, 500, 2)])
def test_ranked_search(spark, monkeypatch, texts, documents, no_documents, best, block, at_once):
    for name, value in (("BEST", best), ("BLOCK_BYTES", block), ("QUERIES_AT_ONCE", at_once)):
        monkeypatch.setattr(ranked_search, name, value)
    items = [(i, t) for i, t in enumerate((texts[3][1], texts[7][1], texts[40][1][:60], "word X one", None, "?!", "unheard-of term", texts[12][1]))] + [(1, "one"), (None, "two"), (3, "word X one")]
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    found = ranked_search.best_documents(documents, queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == plain_ranking(texts, items, best)
    assert ranked_search.best_documents(no_documents, queries).count() == ranked_search.best_documents(documents, queries.limit(0)).count() == 0


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    counts = Counter()
    for doc, text in texts:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-words[o], o) for o in words if one_error(w, o)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n else None for w, n in words.items()}
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return out


def variant_texts() -> list[tuple[int | None, str | None]]:
    """Made up: words with many near ones, each some times as frequent as the one before."""
    draw = random.Random(8)
    words = ["".join(draw.choice("abÀ") for _ in range(draw.randint(5, 8))) for _ in range(250)] + ["letter", "lettër", "leter", "letters", "xletters", "Letter", "xxletters"]
    weights = [draw.choice((1, 6, 40, 250)) for _ in words[:250]] + [900, 30, 9, 150, 25, 90, 5]
    return [(i, " ".join(draw.choices(words, weights, k=700))) for i in range(60)] + made_up_texts()[-12:]


@pytest.mark.parametrize(("index", "most"), [(4096, 1 << 15), (60, 7)])
def test_spelling_variants(spark, monkeypatch, no_documents, index, most):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index)
    monkeypatch.setattr(spelling, "MOST_WORDS", most)
    texts = variant_texts()
    documents = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], "doc_id long, text string, word string, n int").repartition(3)
    found = [tuple(r) for r in spelling.spelling_variants(documents).collect()]
    expected = plain_variants(texts)
    assert len(found) == len(set(found)) and set(found) == expected
    assert any(form and root != form for _, form, root, *_ in expected)
    assert spelling.spelling_variants(no_documents).count() == 0


def test_bit_slices_find_all_single_errors():
    draw = np.random.default_rng(4)
    words = sorted({"".join(draw.choice(list("ab"), draw.integers(6, 8))) for _ in range(300)})
    codes = np.array(words, "U7").view(np.uint32).reshape(-1, 7)
    searched = [i for i, w in enumerate(words) if len(w) == 6]
    a, b = spelling.one_error_matches(codes[searched, :6], codes, 6)
    expected = {(i, j) for i in searched for j in range(len(words)) if one_error(words[i], words[j])}
    assert len(a) == len(expected) and {(searched[i], j) for i, j in zip(a.tolist(), b.tolist())} == expected
