"""Ranked lexical search: the best documents for each of many queries, with pair-bound MaxScore.

Documents are indexed in blocks. A block holds, for every term that the queries use, the documents
with it and the term's impact on their scores. Beside the terms, pairs of terms have lists too: the
intersection of both terms' documents, of which the largest joint impact is kept.

A query pairs its terms by weight. What a pair can add to a score is its largest joint impact, or
that of one term alone: less than the sum of both maxima wherever the two don't peak together. Added
up from the lightest pair on, these bounds tell

* which blocks hold nothing for the query,
* which pairs can't lift a document into the results by themselves; only the documents of the others
  are looked at, and the light terms are added to those still in the running.

The score to beat starts from the pair lists as well: if 50 blocks hold a document with some joint
impact, the 50th best document scores at least that. It rises with the documents found.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.storage import mapped_array, save_array, scratch_folder, written
from matchday.llm.words import hashed_words, small_batches

#: Documents returned for each query.
BEST = 50
#: Queries answered in one pass over the index; the driver and each task hold the terms of no more.
QUERIES_AT_ONCE = 5000
#: Text of one index block.
BLOCK_BYTES = 1 << 23
BLOCKS_PER_TASK = 64
_TERM = np.array([chr(c).isalnum() or c > 127 for c in range(256)])


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, runs of letters, digits and non-ASCII characters, and each text's number of them."""
    return hashed_words(texts, between=~_TERM)


@dataclass(frozen=True)
class Queries:
    """Some queries by their terms: positions in ``vocabulary``, lightest first, and as pairs."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]


def _query_terms(queries: DataFrame, id_column: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The distinct terms of each query id, fetched part by part. Rows that share an id are one query."""

    def hashed(batches):
        for b in batches:
            hashes, counts = term_hashes(b.column(1))
            offsets = np.concatenate(([0], np.cumsum(counts)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))], ["id", "terms"])

    rows = queries.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(hashed, "id long, terms array<long>")
    rows = written(rows.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")), "queries")
    for row in rows.where(F.size("terms") > 0).orderBy("id").toLocalIterator():
        yield row["id"], np.array(row["terms"], np.int64).view(np.uint64)


def _query_parts(queries: DataFrame, id_column: str) -> Iterator[Queries]:
    found = _query_terms(queries, id_column)
    while part := list(islice(found, QUERIES_AT_ONCE)):
        vocabulary = np.unique(np.concatenate([terms for _, terms in part]))
        yield Queries([i for i, _ in part], vocabulary, [np.searchsorted(vocabulary, terms) for _, terms in part])


def _index(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Save the postings of the vocabulary's terms in blocks; returns (block, documents, length, terms, found).

    Per block, ``terms`` are those that occur in it and ``found`` the number of documents with each.
    """
    folder = scratch_folder(documents.sparkSession, "postings")

    def blocks(batches):
        for b in small_batches(batches, 1, BLOCK_BYTES):
            hashes, lengths = term_hashes(b.column(1))
            document = np.repeat(np.arange(len(lengths)), lengths)
            term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[term] == hashes
            posted, times = np.unique(term[known] * len(lengths) + document[known], return_counts=True)
            terms, found = np.unique(posted // len(lengths), return_counts=True)
            name = uuid.uuid4().hex
            ids = b.column(0)
            save_array(folder, f"ids-{name}", ids.fill_null(0).to_numpy(zero_copy_only=False))
            save_array(folder, f"named-{name}", ids.is_valid().to_numpy(zero_copy_only=False))
            save_array(folder, f"lengths-{name}", lengths)
            save_array(folder, f"documents-{name}", (posted % len(lengths)).astype(np.int32))
            save_array(folder, f"times-{name}", times)
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([np.count_nonzero(lengths)]), pa.array([int(lengths.sum())]), pa.array([terms.astype(np.int32)]), pa.array([found.astype(np.int32)])], ["block", "documents", "length", "terms", "found"])

    return written(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, "block string, documents long, length long, terms array<int>, found array<int>"), "blocks")


def _array(block: str, kind: str, dtype: str) -> np.ndarray:
    folder, name = block.rsplit("/", 1)
    return mapped_array(folder, f"{kind}-{name}", dtype)


def _rows(batches) -> Iterator[tuple]:
    """Rows one by one: a text stays a text, a list becomes an array."""
    for b in batches:
        for i in range(b.num_rows):
            yield tuple(c[i].values.to_numpy() if pa.types.is_list(c.type) else c[i].as_py() for c in b.columns)


def _dealt(blocks: DataFrame) -> DataFrame:
    """Index rows are small beside the work they stand for, so they are dealt over many tasks."""
    return blocks.repartition(max(blocks.sparkSession.sparkContext.defaultParallelism, math.ceil(blocks.count() / BLOCKS_PER_TASK)))


def _pairs_of(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A query's terms two by two, lightest first; an odd heaviest term is paired with itself."""
    terms = terms[np.lexsort((terms, weights[terms]))]
    return np.append(terms, terms[-1:] if len(terms) % 2 else terms[:0]).reshape(-1, 2)


def _impacts(block: str, total: int, length: int, weights: np.ndarray, terms: np.ndarray, found: np.ndarray) -> np.ndarray:
    """What each posting adds to its document's score: the term's weight times its damped number of occurrences."""
    # Python's integers don't overflow, however many documents there are.
    damping = np.array([50 + 50 * n * total // length for n in _array(block, "lengths", "int64").tolist()], np.int64)
    times = _array(block, "times", "int64")
    return np.repeat(weights[terms], found) * (1_000_000_000 * times // (1000 * times + 20 * damping[_array(block, "documents", "int32")]))


def _with_pair_lists(blocks: DataFrame, total: int, length: int, weights: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """Save each block's impacts, and add the largest impact of every term and joint impact of every pair in it."""

    def listed(batches):
        for block, terms, found in _rows(batches):
            impacts = _impacts(block, total, length, weights, terms, found)
            folder, name = block.rsplit("/", 1)
            save_array(folder, f"impacts-{name}", impacts)
            documents = _array(block, "documents", "int32")
            begin, end = np.zeros(len(weights), np.int64), np.zeros(len(weights), np.int64)
            end[terms] = np.cumsum(found)
            begin[terms] = end[terms] - found
            joint, own = np.zeros(len(pairs), np.int64), np.zeros(len(_array(block, "lengths", "int64")), np.int64)
            both = np.flatnonzero((end[pairs] > 0).all(1))
            for i, (a, b) in zip(both, pairs[both].tolist()):
                first, second = slice(begin[a], end[a]), slice(begin[b], end[b])
                own[documents[first]] = impacts[first]
                met = own[documents[second]]
                joint[i] = np.where(met > 0, met + impacts[second] * (a != b), 0).max()
                own[documents[first]] = 0
            most = np.maximum.reduceat(impacts, begin[terms]) if len(terms) else impacts
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (block, terms, found, most, joint)], ["block", "terms", "found", "most", "joint"])

    return written(_dealt(blocks.select("block", "terms", "found")).mapInArrow(listed, "block string, terms array<int>, found array<int>, most array<long>, joint array<long>"), "pair-lists")


def _scores_to_beat(lists: DataFrame, pairs: np.ndarray) -> np.ndarray:
    """For each pair, the joint impact that at least ``BEST`` blocks reach, 0 if fewer hold the pair."""
    order = Window.partitionBy("pair").orderBy(F.desc("impact"))
    ranked = lists.select(F.posexplode("joint").alias("pair", "impact")).where("impact > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    out = np.zeros(len(pairs), np.int64)
    for row in ranked.where(F.col("rank") == BEST).select("pair", "impact").toLocalIterator():
        out[row["pair"]] = row["impact"]
    return out


def _candidates(query: np.ndarray, bounds: np.ndarray, least: int, postings, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that score ``least`` or more for a query, and their scores.

    ``query``: the pairs, lightest first; ``bounds``: what these and all lighter ones can add together.
    """
    light = int(np.searchsorted(bounds, least))
    if light == len(bounds):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    scores = np.zeros(size, np.int64)
    for term in np.unique(query[light:]):
        documents, impacts = postings(term)
        scores[documents] += impacts
    found = np.flatnonzero(scores)
    for i in range(light - 1, -1, -1):
        found = found[scores[found] + bounds[i] >= least]
        if not len(found):
            break
        for term in np.unique(query[i]):
            documents, impacts = postings(term)
            if len(documents):
                at = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
                scores[found] += np.where(documents[at] == found, impacts[at], 0)
    found = found[scores[found] >= max(least, 1)]
    return found, scores[found]


def _search(lists: DataFrame, queries: Queries, pairs: list[np.ndarray], numbers: list[np.ndarray], least: np.ndarray) -> DataFrame:
    """(query, doc_id, score): each task's best documents for every query."""
    width, of_query = len(queries.vocabulary), [(p, n) for p, n in zip(pairs, numbers)]

    def searched(batches):
        best = [(np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)) for _ in of_query]
        beat = least.copy()
        for block, terms, n, largest, joint in _rows(batches):
            ids, named = _array(block, "ids", "int64"), _array(block, "named", "bool")
            documents, impacts = _array(block, "documents", "int32"), _array(block, "impacts", "int64")
            most, end = np.zeros(width, np.int64), np.zeros(width, np.int64)
            most[terms], end[terms] = largest, np.cumsum(n)
            begin = end.copy()
            begin[terms] -= n
            for q, (query, number) in enumerate(of_query):
                bounds = np.cumsum(np.maximum(most[query].max(1), joint[number]))
                found, scores = _candidates(query, bounds, beat[q], lambda t: (documents[begin[t] : end[t]], impacts[begin[t] : end[t]]), len(ids))
                if len(found):
                    held = [np.concatenate(x) for x in zip(best[q], (ids[found], named[found], scores))]
                    top = np.lexsort((held[0], ~held[1], -held[2]))[:BEST]
                    best[q] = tuple(x[top] for x in held)
                    if len(top) == BEST:
                        beat[q] = max(beat[q], best[q][2][-1])
        for q, (ids, named, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q, np.int32)), pa.array(ids, mask=~named), pa.array(scores)], ["query", "doc_id", "score"])

    return _dealt(lists).mapInArrow(searched, "query int, doc_id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, id_column: str = "item_id") -> DataFrame:
    """The ``BEST`` highest-scoring documents for each query, as (query id, rank, doc_id, score).

    Equal scores rank by doc_id; documents without an id come last among them. Repeated rows of
    ``documents`` are ranked each. Query rows that share an id are one query with the terms of all of
    them. Null texts have no terms; queries without terms, or whose terms no document has, give no
    rows. Other columns of both tables play no part.
    """
    spark = documents.sparkSession
    out = spark.createDataFrame([], f"{id_column} long, rank int, doc_id long, score long")
    for part in _query_parts(queries, id_column):
        blocks = _index(documents, part.vocabulary)
        total, length = blocks.agg(F.sum("documents"), F.sum("length")).first()
        if not total:
            break
        holders = np.zeros(len(part.vocabulary), np.int64)
        counts = blocks.select(F.explode(F.arrays_zip("terms", "found")).alias("x")).groupBy("x.terms").agg(F.sum("x.found").alias("n"))
        for row in counts.toLocalIterator():
            holders[row["terms"]] = row["n"]
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        pairs = [_pairs_of(terms, weights) for terms in part.terms]
        distinct, places = np.unique(np.concatenate(pairs), axis=0, return_inverse=True)
        numbers = np.split(places.ravel(), np.cumsum([len(p) for p in pairs])[:-1])
        lists = _with_pair_lists(blocks, total, length, weights, distinct)
        beat = _scores_to_beat(lists, distinct)
        found = _search(lists, part, pairs, numbers, np.array([beat[n].max() for n in numbers]))
        first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= BEST)
        names = spark.createDataFrame(list(enumerate(part.ids)), f"query int, {id_column} long")
        out = out.unionByName(written(ranked.join(F.broadcast(names), "query").select(id_column, "rank", "doc_id", "score"), "ranked"))
    return out
