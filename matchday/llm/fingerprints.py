"""Near duplicates by SimHash fingerprints, found through covering locality-sensitive hashing.

A fingerprint has 64 bits; each is the majority vote of the hashes of a text's three-word shingles.
Two documents are linked if their fingerprints differ in two bits at most.

Candidates come from seven tables. Every bit position carries a non-zero vector of three bits, and
table ``v`` keeps the positions whose vector has an odd overlap with ``v``. Whatever two positions
differ, some ``v`` overlaps evenly with both vectors, so that table ignores both and the pair falls
into one of its buckets: no pair within the radius is missed, and no luck is involved.

Buckets are compared in place while they are small. In a larger one no pairs are made: each member
is posted under itself and its 64 one-bit neighbours instead. Two fingerprints share a posting
exactly if they differ in at most two bits, and no posting has more than 65 members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import components
from matchday.llm.storage import written
from matchday.llm.words import small_batches, word_stretches

SHINGLE, SEED, BITS = 3, 42, 64
#: Largest number of differing bits between linked fingerprints.
RADIUS = 2
#: Members up to which a bucket's fingerprints are compared with each other.
SMALL_BUCKET = 32
#: Parts that the postings of a bucket are spread over, so that a full bucket isn't one task's work.
SPREAD = 16


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Bit masks such that any ``radius`` positions are all left out by at least one of them."""
    vectors = (1 << radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text, 0 if it has no words.

    A-Z count as lower-case. A text with fewer words than a shingle has is one shingle as a whole.
    """
    votes, total, last = np.zeros(BITS, np.int64), 0, []
    for words in word_stretches(text):
        words = last + words
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate(([0], ends[:-1])).tolist()
        digests = [xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, (ends[SHINGLE - 1 :] - 1).tolist())]
        if digests:
            votes += np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
            total += len(digests)
        last = words[-(SHINGLE - 1) :]
    if not total and last:
        votes, total = np.unpackbits(np.frombuffer(xxhash.xxh64_digest(b" ".join(last), SEED), np.uint8)), 1
    return int.from_bytes(np.packbits(2 * votes > total).tobytes())


def _fingerprints(batches):
    for b in small_batches(batches, 1):
        found = [_signed(fingerprint(t or b"")) for t in b.column(1).cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.int64())], ["doc_id", "bits"])


def close_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``bits`` within the radius of each other.

    Pairs that a third fingerprint joins anyway may be left out.
    """
    tables = F.inline(F.array(*[F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("kept")) for i, mask in enumerate(covering_masks())]))
    posted = fingerprints.select("bits", tables).withColumn("part", F.pmod(F.xxhash64("bits"), F.lit(SPREAD)).cast("int"))
    full = posted.groupBy("table", "kept").agg(F.count("*").alias("members")).where("members > 1")
    full = full.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    met = written(posted.join(full, ["table", "kept", "part"]).select("table", "kept", "bits", "members"), "buckets")

    def near(a, b):
        return F.bit_count(a.bitwiseXOR(b)) <= RADIUS

    small = met.where(F.col("members") <= SMALL_BUCKET).groupBy("table", "kept").agg(F.collect_list("bits").alias("all"))
    small = small.select("all", F.explode("all").alias("a"))
    small = small.select("a", F.explode(F.filter("all", lambda b: (b > F.col("a")) & near(b, F.col("a")))).alias("b"))
    large = met.where(F.col("members") > SMALL_BUCKET).select("bits").distinct()
    beside = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(BITS)])
    shared = large.select("bits", F.explode(beside).alias("met")).groupBy("met").agg(F.collect_list("bits").alias("all")).where(F.size("all") > 1)
    large = shared.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b")
    return small.unionByName(large).distinct()


def _named(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Join each row to the ``names`` of its fingerprint, ``copies`` telling how many rows have it.

    Fingerprints of more than a thousandth of all rows, a thousand at most, are broadcast.
    """
    total = names.agg(F.sum("copies")).first()[0] or 0
    common = F.broadcast(names.where(1000 * F.col("copies") > total))
    rest = rows.join(common.select("bits"), "bits", "left_anti").join(names, "bits")
    return rows.join(common, "bits").unionByName(rest)


def fingerprint_components(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint, in 16 hexadecimal digits, and its component of linked documents.

    A component is named by its smallest doc_id. Texts without words, null ones included, have
    fingerprint 0 and are linked like any other. Repeated rows all come back; rows without an id
    get the component of their fingerprint, null if nothing in it has an id.
    """
    marks = written(documents.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    nodes = written(marks.groupBy("bits").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "fingerprint-nodes")
    parts = components(close_links(nodes)).withColumnRenamed("node", "of").withColumnRenamed("component", "joined")
    members = nodes.join(parts, F.col("bits") == F.col("of"), "left").select("bits", "doc_id", "copies", F.coalesce("joined", "bits").alias("joined"))
    least = members.groupBy(F.col("joined").alias("name")).agg(F.min("doc_id").alias("component_id"))
    names = written(members.join(least, F.col("joined") == F.col("name")).select("bits", "copies", "component_id"), "fingerprint-names")
    return _named(marks, names).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
