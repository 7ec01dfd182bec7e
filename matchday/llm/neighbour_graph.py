"""Approximate nearest neighbours by largest inner product, over pruned neighbour graphs.

The vectors are dealt into shards of bounded size and similar lengths, as beside a very long vector
the others could not be told apart. Each shard gets a directed graph: a greedy
search over the graph so far proposes a new vector's neighbours, and pruning keeps a near one only
if none kept before is much closer to it, so that the edges point in diverse directions. A query
runs a beam search over every shard's graph, and the best of all shards are its answer.

Equal vectors are one node with the smallest of their ids, as many as an answer can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.storage import mapped_array, save_array, scratch_folder, written

#: Vectors in a shard, about.
SHARD_SIZE = 12_000
#: Most edges of a node, and how much closer a kept neighbour must be to push another one out.
EDGES, SLACK = 32, 1.2
#: Nodes that a search keeps in view while building and while answering.
BUILD_BEAM, BEAM = 64, 128
_BATCH = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def length_band(vector: Column) -> Column:
    """A number that vectors share whose lengths differ by less than a factor of 4; lengths from 0.5 to 2 are band 0."""
    most = F.array_max(F.transform(vector, F.abs))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / most) * (x / most))
    return F.round((F.log2(most) + F.log2(squares) / 2) / 2).cast("int")


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query, the ``beam`` nearest nodes that a greedy walk finds, nearest first; -1 where there are fewer."""
    n, out = len(queries), np.full((len(queries), beam), -1, np.int32)
    norms = np.einsum("ij,ij->i", points, points)
    seen = np.zeros((n, len(points)), bool)
    ids, distances = np.full((n, beam), -1, np.int32), np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    ids[:, 0], done[:, 0], seen[:, 0] = 0, False, True
    distances[:, 0] = norms[0] - 2 * queries @ points[0]
    active = np.arange(n)
    while len(active):
        waiting = np.where(done[active], np.inf, distances[active])
        nearest = waiting.argmin(1)
        more = np.isfinite(waiting[np.arange(len(active)), nearest])
        active, nearest = active[more], nearest[more]
        if not len(active):
            break
        done[active, nearest] = True
        found = graph[ids[active, nearest]]
        new = (found >= 0) & ~seen[active[:, None], found]
        seen[active[:, None], np.where(found >= 0, found, ids[active, nearest][:, None])] = True
        row, column = np.nonzero(new)
        node = found[row, column]
        d = np.full(found.shape, np.inf, np.float32)
        d[row, column] = norms[node] - 2 * np.einsum("ij,ij->i", points[node], queries[active[row]])
        all_d = np.concatenate((distances[active], d), 1)
        best = np.argpartition(all_d, beam - 1, 1)[:, :beam]
        distances[active] = np.take_along_axis(all_d, best, 1)
        ids[active] = np.take_along_axis(np.concatenate((ids[active], found), 1), best, 1)
        done[active] = np.take_along_axis(np.concatenate((done[active], ~new), 1), best, 1)
    order = distances.argsort(1)
    out[:] = np.where(np.isfinite(np.take_along_axis(distances, order, 1)), np.take_along_axis(ids, order, 1), -1)
    return out


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to EDGES neighbours for each node out of its candidates (-1: none)."""
    near = points[candidates]
    own = points[nodes]
    distance = np.einsum("bcd,bcd->bc", near, near) - 2 * np.einsum("bcd,bd->bc", near, own) + np.einsum("bd,bd->b", own, own)[:, None]
    distance = np.where((candidates < 0) | (candidates == nodes[:, None]), np.inf, np.maximum(distance, 0))
    order = distance.argsort(1)
    candidates, distance = np.take_along_axis(candidates, order, 1), np.take_along_axis(distance, order, 1)
    near = np.take_along_axis(near, order[:, :, None], 1)
    norms = np.einsum("bcd,bcd->bc", near, near)
    between = norms[:, :, None] + norms[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    edges, rows = np.full((len(nodes), EDGES), -1, np.int32), np.arange(len(nodes))
    for k in range(EDGES):
        nearest = distance.argmin(1)
        some = np.isfinite(distance[rows, nearest])
        if not some.any():
            break
        edges[some, k] = candidates[rows, nearest][some]
        distance[rows, nearest] = np.inf
        distance[SLACK**2 * between[rows, nearest] <= distance] = np.inf
    return edges


def build_graph(points: np.ndarray) -> np.ndarray:
    """Edges of each node, -1 where there are fewer. Nodes join in their order, in growing batches."""
    graph, at = np.full((len(points), EDGES), -1, np.int32), 1
    while at < len(points):
        end = min(len(points), at + min(max(at, 16), _BATCH))
        nodes = np.arange(at, end, dtype=np.int32)
        found = beam_search(points[:at], graph[:at], points[at:end], BUILD_BEAM)
        graph[at:end] = prune(points, nodes, found)
        # The way back: each new edge proposes its start to its end.
        to, start = graph[at:end].ravel(), np.repeat(nodes, EDGES)
        to, start = to[to >= 0], start[to >= 0]
        order = np.argsort(to, kind="stable")
        to, start = to[order], start[order]
        ends, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        for a in range(0, len(ends), _BATCH):
            own = slice(first[a], first[min(a + _BATCH, len(ends)) - 1] + counts[min(a + _BATCH, len(ends)) - 1])
            wide = np.full((len(ends[a : a + _BATCH]), int(counts[a : a + _BATCH].max())), -1, np.int32)
            wide[np.searchsorted(ends[a : a + _BATCH], to[own]), place[own]] = start[own]
            graph[ends[a : a + _BATCH]] = prune(points, ends[a : a + _BATCH], np.concatenate((graph[ends[a : a + _BATCH]], wide), 1))
        at = end
    return graph


def _one_length(vectors: np.ndarray) -> np.ndarray:
    """Scale to length 1 at most, and add a component that makes it 1; the nearest are then those of largest inner product."""
    vectors = vectors / np.abs(vectors).max()
    squares = np.einsum("ij,ij->i", vectors, vectors)
    squares, vectors = squares / squares.max(), vectors / np.sqrt(squares.max())
    return np.column_stack((vectors, np.sqrt(np.maximum(1 - squares, 0)))).astype(np.float32)


def _directions(queries: np.ndarray) -> np.ndarray:
    """Queries of length 1, with 0 for the component that was added to the vectors."""
    queries = queries / np.abs(queries).max(1, keepdims=True)
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    return np.column_stack((queries, np.zeros(len(queries)))).astype(np.float32)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of the ``queries``.

    Returns query_id, rank, vec_id and score, best first, ties to the smaller id. A row with the
    query's own id is no answer. Rows without an id, and vectors that are null, zero or hold null,
    NaN or infinite components take no part; vectors of different lengths never meet.
    """
    spark, folder = vectors.sparkSession, scratch_folder(vectors.sparkSession, "graphs")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(usable(F.col("v")) & F.col("id").isNotNull())
    same = Window.partitionBy("v").orderBy("id")
    rows = rows.distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    nodes = written(rows.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumns({"size": F.size("v"), "band": length_band(F.col("v"))}), "nodes")
    kinds, n_shards = [], 0
    for kind in nodes.groupBy("size", "band").count().collect():
        kinds.append((kind["size"], kind["band"], n_shards, -(-kind["count"] // SHARD_SIZE)))
        n_shards += kinds[-1][-1]
    if not kinds:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    kinds = F.broadcast(spark.createDataFrame(kinds, "size int, band int, first int, shards int"))

    def build(group: pa.Table) -> pa.Table:
        size, shard = group["size"][0].as_py(), group["shard"][0].as_py()
        group = group.combine_chunks()
        points = group["v"].chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        order = np.random.default_rng(0).permutation(np.lexsort(points.T[::-1]))
        ids = group["ids"].take(pa.array(order)).combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        graph = build_graph(_one_length(points[order]))
        starts = np.concatenate(([0], np.cumsum(np.diff(ids.offsets.to_numpy()))))
        for name, values in (("points", points[order]), ("edges", graph), ("starts", starts.astype(np.int64)), ("ids", ids.flatten().to_numpy())):
            save_array(folder, f"{name}-{size}-{shard}", values)
        return pa.table({"size": pa.array([size], pa.int32()), "shard": pa.array([shard], pa.int32()), "nodes": [len(points)]})

    dealt = nodes.join(kinds, ["size", "band"]).select("v", "ids", "size", (F.col("first") + F.pmod(F.xxhash64("v"), "shards")).cast("int").alias("shard"))
    built = written(dealt.groupBy("size", "shard").applyInArrow(build, "size int, shard int, nodes long"), "built")
    parts = built.groupBy(F.col("size").alias("length")).agg(F.collect_list("shard").alias("shards"))

    asked = queries.select(F.col(id_column).cast("long").alias("query_id"), F.col(vector).cast("array<double>").alias("v"))
    asked = asked.where(usable(F.col("v")) & F.col("query_id").isNotNull()).distinct()
    asked = asked.join(parts, F.size("v") == F.col("length")).select("query_id", "v", F.size("v").alias("size"), F.explode("shards").alias("shard"))

    def search(batches):
        for b in batches:
            query, size, shard = b["query_id"].to_numpy(), b["size"].to_numpy(), b["shard"].to_numpy()
            for pair in np.unique(np.column_stack((size, shard)), axis=0):
                at = np.flatnonzero((size == pair[0]) & (shard == pair[1]))
                wanted = b["v"].take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1)
                for a in range(0, len(at), _BATCH):
                    yield _answers(folder, f"{pair[0]}-{pair[1]}", query[at[a : a + _BATCH]], wanted[a : a + _BATCH], k)

    spread = asked.repartition(n_shards * 4, "size", "shard", F.pmod(F.xxhash64("query_id"), F.lit(4)))
    found = spread.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _answers(folder: str, shard: str, query: np.ndarray, wanted: np.ndarray, k: int) -> pa.RecordBatch:
    """The best of one shard for each query, with exact scores."""
    points = mapped_array(folder, f"points-{shard}", "float64").reshape(-1, wanted.shape[1])
    graph = mapped_array(folder, f"edges-{shard}", "int32").reshape(-1, EDGES)
    starts, ids = mapped_array(folder, f"starts-{shard}", "int64"), mapped_array(folder, f"ids-{shard}", "int64")
    found = beam_search(_one_length(points), graph, _directions(wanted), max(BEAM, 2 * k))
    row, column = np.nonzero(found >= 0)
    node = found[row, column]
    score = np.einsum("ij,ij->i", points[node], wanted[row])
    copies = starts[node + 1] - starts[node]
    at = np.repeat(starts[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    row, score, vec = np.repeat(row, copies), np.repeat(score, copies), ids[at]
    other = vec != query[row]
    row, score, vec = row[other], score[other], vec[other]
    order = np.lexsort((vec, -score, row))
    row = row[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    order, row = order[rank < k], row[rank < k]
    return pa.RecordBatch.from_arrays([pa.array(query[row]), pa.array(vec[order]), pa.array(score[order])], ["query_id", "vec_id", "score"])


def nearest_to_every_20th(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest rows for each row whose id is divisible by 20."""
    return nearest(embeddings, embeddings.where("vec_id % 20 = 0"))
