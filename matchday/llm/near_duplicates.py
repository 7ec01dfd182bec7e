"""Near-duplicate documents by an inverted join on MinHash signatures.

A document is the set of its five-word shingles, and its signature holds the smallest value of the
set under each of 64 hash functions. Documents with equal sets become one node. Each node is posted
under every (coordinate, value) of its signature, and nodes that meet under enough of them are
candidates, whose links are then confirmed on the full sets.

Two steps keep the lists short without losing a candidate:

* Prefix: nodes with ``LEAST_EQUAL`` of 64 equal values must meet under one of their
  ``64 - LEAST_EQUAL + 1`` rarest values. Only those are joined, so a passage that many documents
  quote brings nothing together unless it makes up more than half of a document.
* Skip: in each list, members are first compared with a few pivots only, those that have most in
  common with others: of a text and its many altered copies, that is the text itself. Lists whose
  members have ended up in one component are then skipped. Members that are still apart all meet once
  more, so nothing depends on the choice of pivots: each is split into what it has in common with
  a central member and the rest, and two are paired only if these parts leave room for a link. Most
  pairs would have to share shingles of the rest, and are found by those.

What two documents can have in common is at most what each of them shares with any other. Members
whose own shingles rule a link out in this way are never paired.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm import hash_arrays as ha
from matchday.llm.components import components
from matchday.llm.storage import mapped_array, save_array, scratch_folder, written
from matchday.llm.words import hashed_words, mix, small_batches

SHINGLE, COORDINATES = 5, 64
#: Documents are near duplicates if they share this part, in percent, of all their shingles.
LEAST_SHARED = 75
#: Equal signature values that make a candidate: four deviations below the 48 expected at 75 %.
LEAST_EQUAL = 34
#: Rounds of comparing with pivots before all that is left is compared.
PIVOT_ROUNDS = 3
_FACTORS = mix(np.arange(1, COORDINATES + 1)) | np.uint64(1)
_PLACES = mix(np.arange(101, 101 + SHINGLE)) | np.uint64(1)
#: Shingles whose values are computed at once.
_BLOCK = 2048


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of each text. Fewer words than a shingle has are one together."""
    words, counts = hashed_words(texts)
    ends = np.cumsum(counts)
    if len(words) >= SHINGLE:
        n = len(words) - SHINGLE + 1
        shingles = mix(sum(words[i : i + n] * _PLACES[i] for i in range(SHINGLE)))
    for start, end in zip(ends - counts, ends):
        if end - start >= SHINGLE:
            yield np.unique(shingles[start : end - SHINGLE + 1])
        elif end > start:
            yield mix(np.sum(words[start:end] * _PLACES[: end - start], keepdims=True) + np.uint64(end - start))
        else:
            yield np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function, its upper half."""
    lows = [(shingles[a : a + _BLOCK, None] * _FACTORS).min(0) for a in range(0, len(shingles), _BLOCK)]
    return (np.min(lows, 0) >> np.uint64(32)).astype(np.uint32)


def _node(shingles: np.ndarray) -> int:
    """A name for the set, the same for equal sets."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _marks(batches):
    for b in small_batches(batches, 1):
        rows, values = [], []
        for shingles in shingle_sets(b.column(1)):
            rows.append((len(shingles), _node(shingles) if len(shingles) else None))
            values.append(signature(shingles).astype(np.int32) if len(shingles) else None)
        n, node = zip(*rows)
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(values, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "node", "signature"])


def _prefix_lists(nodes: DataFrame) -> DataFrame:
    """(value, node, size, common): the postings under which candidates must meet.

    ``common`` tells how many others a node meets under all its values.
    """
    posted = nodes.select("node", "size", F.posexplode("signature").alias("place", "low"))
    posted = posted.select("node", "size", F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("low").cast("long").bitwiseAND(0xFFFFFFFF)).alias("value"))
    shared = posted.groupBy(F.col("value").alias("met")).agg(F.count("*").alias("members")).where("members > 1")
    rarest = Window.partitionBy("node").orderBy("members", "value")
    ranked = posted.join(shared, F.col("value") == F.col("met")).withColumn("rank", F.row_number().over(rarest))
    own = Window.partitionBy("node")
    ranked = ranked.withColumns({"n": F.count("*").over(own), "common": F.sum("members").over(own)})
    # Values that no other node has are rarer still and fill the prefix first.
    return ranked.where(F.col("rank") <= F.col("n") - LEAST_EQUAL + 1).select("value", "node", "size", "common")


def _save_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Save shingle sets and signatures of the ``wanted`` (node, doc_id); returns (node, file, start, size).

    The ids become a sorted hash array, so that the texts are read where they lie and never shuffled.
    """
    folder, bits = scratch_folder(documents.sparkSession, "sets"), ha.shard_bits(documents)

    def save_ids(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        keys = np.unique(mix(group["doc_id"].to_numpy()))
        save_array(folder, f"wanted-{shard}", keys)
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": [len(keys)]})

    def sharded(batches):
        for b in batches:
            shard = (mix(b.column(0).to_numpy()) >> np.uint64(64 - bits)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(shard), b.column(0)], ["shard", "doc_id"])

    ids = wanted.select("doc_id").mapInArrow(sharded, "shard int, doc_id long")
    found = {r.shard: r.size for r in ids.groupBy("shard").applyInArrow(save_ids, "shard int, size long").collect()}
    sizes = tuple(found.get(s, 0) for s in range(1 << bits))

    def sets(batches):
        for b in small_batches(batches, 1):
            keys = mix(b.column(0).to_numpy(zero_copy_only=False))
            order = np.argsort(keys)
            own = np.sort(order[ha.rows_of_keys(folder, "wanted", sizes, keys[order]) >= 0])
            found = [s for s in shingle_sets(b.column(1).take(pa.array(own))) if len(s)]
            if found:
                name = uuid.uuid4().hex
                save_array(folder, f"shingles-{name}", np.concatenate(found))
                save_array(folder, f"signatures-{name}", np.array([signature(s) for s in found]))
                lengths = np.array([len(s) for s in found])
                yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in found]), pa.array([f"{folder}/{name}"] * len(found)), pa.array(np.arange(len(found))), pa.array(np.cumsum(lengths) - lengths), pa.array(lengths)], ["node", "file", "row", "start", "size"])

    rows = documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(sets, "node long, file string, row long, start long, size long")
    return written(rows.groupBy("node").agg(F.min(F.struct("file", "row", "start", "size")).alias("at")), "sets")


def _shared_shingles(sets: DataFrame, bits: int) -> DataFrame:
    """(node, shared): how many of a set's shingles occur in another of the sets."""

    def dealt(batches):
        for b in batches:
            for a in range(0, b.num_rows, 1000):
                rows = b.slice(a, 1000)
                found = [_saved_set(x) for x in rows["at"].to_pylist()]
                keys, owners = np.concatenate(found), np.repeat(rows["node"].to_numpy(), [len(s) for s in found])
                order = np.argsort(keys)
                keys, owners = keys[order], owners[order]
                blocks = [(shard, keys[part].tobytes(), owners[part].tobytes()) for shard, part in ha.shards_of(keys, bits)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), (pa.int32(), pa.binary(), pa.binary()))], ["shard", "keys", "owners"])

    def met(group: pa.Table) -> pa.Table:
        keys, owners = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in group[c]]) for c, t in (("keys", "uint64"), ("owners", "int64")))
        order = np.argsort(keys)
        same = np.append(keys[order][1:] == keys[order][:-1], False)
        nodes, counts = np.unique(owners[order][same | np.roll(same, 1)], return_counts=True)
        # Counts go on in blocks too, dealt by the node they belong to.
        part = mix(nodes) >> np.uint64(64 - bits)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        blocks = [(int(part[own[0]]), nodes[own].tobytes(), counts[own].astype(np.int64).tobytes()) for own in np.split(order, cuts) if len(own)]
        return pa.table([pa.array([block[i] for block in blocks], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["part", "nodes", "counts"])

    def total(group: pa.Table) -> pa.Table:
        nodes, counts = (np.concatenate([np.frombuffer(x.as_buffer(), "int64") for x in group[c]]) for c in ("nodes", "counts"))
        nodes, shared = ha.summed(nodes, counts)
        return pa.table({"node": nodes, "shared": shared})

    blocks = sets.mapInArrow(dealt, "shard int, keys binary, owners binary")
    counts = blocks.groupBy("shard").applyInArrow(met, "part int, nodes binary, counts binary")
    return counts.groupBy("part").applyInArrow(total, "node long, shared long")


def _saved_set(at: dict) -> np.ndarray:
    folder, name = at["file"].rsplit("/", 1)
    return mapped_array(folder, f"shingles-{name}", "uint64")[at["start"] : at["start"] + at["size"]]


def _confirmed(batches):
    """Links among pairs of saved sets: enough equal signature values, then enough common shingles."""
    for b in batches:
        keep = np.zeros(b.num_rows, bool)
        for i, (x, y) in enumerate(zip(b["x"].to_pylist(), b["y"].to_pylist())):
            small, large = sorted((x["size"], y["size"]))
            if 100 * small < LEAST_SHARED * large:
                continue
            (xf, xn), (yf, yn) = x["file"].rsplit("/", 1), y["file"].rsplit("/", 1)
            lows = [mapped_array(f, f"signatures-{n}", "uint32").reshape(-1, COORDINATES)[r] for f, n, r in ((xf, xn, x["row"]), (yf, yn, y["row"]))]
            if np.count_nonzero(lows[0] == lows[1]) < LEAST_EQUAL:
                continue
            both = np.concatenate((_saved_set(x), _saved_set(y)))
            both.sort(kind="stable")
            common = np.count_nonzero(both[1:] == both[:-1])
            keep[i] = 100 * common >= LEAST_SHARED * (len(both) - common)
        yield pa.RecordBatch.from_arrays([b["a"].filter(pa.array(keep)), b["b"].filter(pa.array(keep))], ["a", "b"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    pairs = pairs.distinct().join(sets.select(F.col("node").alias("a"), F.col("at").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("at").alias("y")), "b")
    return written(pairs.select("a", "b", "x", "y").repartition("a", "b").mapInArrow(_confirmed, "a long, b long"), "confirmed")


def _beside_centre(batches):
    """How many of its shingles each set shares with the central one of its group, and the others."""
    for b in batches:
        inside, rest = [], []
        for at, centre in zip(b["at"].to_pylist(), b["centre_at"].to_pylist()):
            own = _saved_set(at)
            others = np.setdiff1d(own, _saved_set(centre), assume_unique=True)
            inside.append(len(own) - len(others))
            rest.append(others.view(np.int64))
        yield pa.RecordBatch.from_arrays([*(b[c] for c in ("centre", "node", "size", "component")), pa.array(inside, pa.int64()), pa.array(rest, pa.list_(pa.int64()))], ["centre", "node", "size", "component", "inside", "rest"])


def _shared_parts(members: DataFrame) -> DataFrame:
    """What each member shares with other components outside its group's centre, in parts.

    Shingles that the same members hold are one part, named by its ``holders``, with their number as
    its ``weight``. One changed word makes five shingles but one part. ``left`` is the weight of this
    part and all commoner ones of the member.
    """
    shingles = members.select("centre", "node", "size", "component", "inside", F.explode("rest").alias("shingle"))
    met = shingles.groupBy(F.col("centre").alias("group"), F.col("shingle").alias("of")).agg(
        F.bit_xor(F.xxhash64("node")).alias("holders"), F.count("*").alias("n_holders"), F.min("component").alias("least"), F.max("component").alias("most"))
    met = met.where("least <> most").drop("least", "most")
    parts = shingles.join(met, (F.col("centre") == F.col("group")) & (F.col("shingle") == F.col("of")))
    parts = parts.groupBy("centre", "node", "size", "component", "inside", "holders", "n_holders").agg(F.count("*").alias("weight"))
    commonest = Window.partitionBy("centre", "node").orderBy(F.desc("n_holders"), "holders").rowsBetween(Window.unboundedPreceding, 0)
    return written(parts.withColumn("left", F.sum("weight").over(commonest)).drop("n_holders"), "parts")


def _pairs_apart(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (a, b) of different components that meet in a list and that may be linked.

    With a central set C, a and b share at most min(|a & C|, |b & C|) shingles inside C, and outside
    it the parts that both hold. These are joined from the rarest on, and only while what is left of
    both members is enough for a link; the rest counts as shared.
    """
    centre = apart.groupBy(F.col("value").alias("list")).agg(F.max_by("node", F.struct("common", "node")).alias("centre"))
    groups = apart.join(centre, F.col("value") == F.col("list")).select("centre", "node", "size", "component").distinct()
    groups = groups.join(sets.select("node", "at"), "node").join(sets.select(F.col("node").alias("centre"), F.col("at").alias("centre_at")), "centre")
    members = written(groups.select("centre", "node", "size", "component", "at", "centre_at").mapInArrow(_beside_centre, "centre long, node long, size long, component long, inside long, rest array<long>"), "members")
    different = (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))

    def sides(rows: DataFrame, *on: str):
        return (rows.select(*on, *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c not in on]) for side in "ab")

    def linkable(outside):
        common = F.least("inside_a", "inside_b") + outside
        return 100 * common >= LEAST_SHARED * (F.col("size_a") + F.col("size_b") - common)

    a, b = sides(_shared_parts(members), "centre", "holders", "weight")
    left = F.least("left_a", "left_b")
    outside = a.join(b.drop("weight"), ["centre", "holders"]).where(different & linkable(left))
    outside = outside.groupBy("centre", *[f"{c}_{side}" for side in "ab" for c in ("node", "size", "inside")]).agg((F.sum("weight") + F.min(left - F.col("weight"))).alias("outside"))
    a, b = sides(members.drop("rest"), "centre")
    inside = a.join(b, "centre").where(different & linkable(F.lit(0)))
    names = F.col("node_a").alias("a"), F.col("node_b").alias("b")
    return outside.where(linkable(F.col("outside"))).select(*names).unionByName(inside.select(*names))


def _labelled(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The lists that still hold more than one component, with each member's component."""
    parts = components(links).withColumnRenamed("node", "of")
    lists = lists.join(parts, F.col("node") == F.col("of"), "left").select("value", "node", "size", "shared", "common", F.coalesce("component", "node").alias("component"))
    apart = lists.groupBy(F.col("value").alias("list")).agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    return written(lists.join(apart, F.col("value") == F.col("list"), "left_semi"), "lists")


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Each document's number of shingles, its component of linked documents, and whether it is the one to keep.

    A component is named by its smallest doc_id, which is kept. Null and blank texts have no
    shingles and are linked with nothing. Repeated rows of an id fall together if their texts do;
    documents without an id are components of their own, named null, and are kept.
    """
    marks = written(documents.select("doc_id", "text").mapInArrow(_marks, "doc_id long, n_shingles long, node long, signature array<int>"), "marks")
    nodes = marks.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"), F.any_value("signature").alias("signature"))
    nodes = written(nodes, "nodes")
    lists = written(_prefix_lists(nodes), "lists")
    wanted = nodes.select("node", "doc_id").join(lists.select("node").distinct(), "node", "left_semi")
    sets = _save_sets(documents, wanted)
    lists = lists.join(_shared_shingles(sets, ha.shard_bits(documents)), "node").where(100 * F.col("shared") >= LEAST_SHARED * F.col("size"))
    lists = written(lists, "lists")

    apart, links = lists.withColumn("component", F.col("node")), None
    for turn in range(PIVOT_ROUNDS):
        others = apart.select(F.col("value").alias("list"), F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("shared").alias("other_shared"), F.col("component").alias("other_component"), "common")
        apart = apart.drop("common")
        # An eighth of the lists weighs its members alike, so that a group in many lists gets several pivots.
        chance = F.pmod(F.xxhash64("other", F.pmod("list", F.lit(8)), F.lit(turn)), F.lit(1000)) / 1000
        others = others.groupBy("list").agg(F.max_by(F.struct("other", "other_size", "other_shared", "other_component"), F.struct(F.col("common") * (1 - turn * chance / 10), "other")).alias("pivot")).select("list", "pivot.*")
        met = (F.col("value") == F.col("list")) & (F.col("component") != F.col("other_component"))
        common = F.least("shared", "other_shared")
        met &= 100 * common >= LEAST_SHARED * (F.col("size") + F.col("other_size") - common)
        pairs = apart.join(others, met).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        found = _links(pairs, sets)
        links = found if links is None else links.unionByName(found)
        apart = _labelled(lists, links)
    links = links.unionByName(_links(_pairs_apart(apart, sets), sets))

    parts = components(links).withColumnRenamed("node", "of")
    members = nodes.select("node", "doc_id").join(parts, F.col("node") == F.col("of"), "left").select(F.col("node").alias("of"), "doc_id", F.coalesce("component", "node").alias("component"))
    least = members.groupBy(F.col("component").alias("named")).agg(F.min("doc_id").alias("component_id"))
    names = members.join(least, F.col("component") == F.col("named")).select("of", "component_id")
    rows = marks.select("doc_id", "n_shingles", "node").join(names, F.col("node") == F.col("of"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without the near duplicates of others, with their columns as they were.

    Of repeated rows of a kept id all stay.
    """
    dropped = near_duplicate_components(documents).where("NOT kept").select(F.col("doc_id").alias("__dropped")).distinct()
    return documents.join(dropped, F.col("doc_id") == F.col("__dropped"), "left_anti")
