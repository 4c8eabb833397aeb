"""Near duplicates by one-permutation MinHash, confirmed on full shingle sets.

Two texts are linked if at least ``PERCENT`` of their five-word shingles are
shared, and linked texts form groups.

*Signatures.* Every shingle is hashed once. The hash range is cut into
``BANDS * ROWS`` bins, each represented by its smallest hash. An empty bin
borrows from the first filled bin in a random order of its own, the same for
all texts, so short texts keep comparable signatures. A pair at the threshold
shares none of the 40 buckets about once in four million.

*Copies.* Texts with equal sets are one node from the start, however many.

*Candidates.* The members of a bucket are compared with its smallest member
only: edges form a star and grow with the bucket, not with its square. Sets of
both ends confirm each edge.

*The rest.* A star can miss a link between two members that both differ from
its centre. Buckets that one group has taken over need no more work, and that
is nearly all of them. The members of the others are compared exactly: an index
of their shingles gives the overlap with every set at once. Members of a bucket
of more than ``BLOCK_MEMBERS`` don't all meet, but only where two groups share a
shingle that is rare among them; any two sets that are alike enough do. Texts
with no more in common than a passage known to many never meet there, so that
such a passage costs no more than its length.

Steps that later ones read several times are written to the shared folder.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.encoders import ragged_take
from nightjar.llm.hashing import mixed, ngram_hashes
from nightjar.llm.staging import staged

SHINGLE_WORDS, PERCENT = 5, 75
BANDS, ROWS = 40, 4
BLOCK_MEMBERS = 2000
#: Rows of ids and keys that may be broadcast, about 40 bytes each; more are shuffled.
BROADCAST_ROWS = 500_000

_EDGES = (np.arange(BANDS * ROWS + 1) * ((1 << 64) // (BANDS * ROWS))).astype(np.uint64)
_EDGES[-1] = np.uint64((1 << 64) - 1)
#: For each bin, the order in which it looks at other bins when it is empty.
_TURN = np.random.default_rng(11).permuted(np.tile(np.arange(BANDS * ROWS, dtype=np.int16), (BANDS * ROWS, 1)), axis=1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; words end at ASCII white space, A-Z count as a-z."""
    return np.unique(mixed(ngram_hashes((text or "").encode("utf-8", "surrogatepass").lower().split(), SHINGLE_WORDS)))


def set_key(shingles: np.ndarray) -> bytes | None:
    """128 bits that name a set; None for the empty set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def bucket_numbers(shingles: np.ndarray) -> np.ndarray:
    """One bucket per band of a set's signature."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    at = np.searchsorted(shingles, _EDGES)
    filled = at[1:] > at[:-1]
    signature = shingles[np.minimum(at[:-1], len(shingles) - 1)]
    full, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
    if not len(full):  # only the very last hash value lies in no bin
        signature[:] = shingles[0]
    elif len(empty):
        signature[empty] = signature[full[_TURN[np.ix_(empty, full)].argmin(1)]]
    buckets = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        buckets = mixed(buckets + row)
    return buckets.view(np.int64)


def signed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``key`` and ``buckets`` of each document; no key or buckets for an empty set."""

    def sign(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64(), size=len(sets)), pa.array(map(set_key, sets), pa.binary(), size=len(sets)),
                pa.array(map(bucket_numbers, sets), pa.list_(pa.int64()), size=len(sets)),
            ], ["doc_id", "n_shingles", "key", "buckets"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, n_shingles long, key binary, buckets array<long>")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows`` with a broadcast hint if there are at most ``BROADCAST_ROWS``."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def sets_of(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """``key`` and ``shingles`` of the documents in ``nodes`` (``doc_id``, ``key``).

    Rows that repeat a document repeat its set, which does no harm to links.
    """

    def collect(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch.column("text")]
            kept = [s.view(np.int64) if set_key(s) == key else None for s, key in zip(sets, batch.column("key").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(kept, pa.list_(pa.int64()))], ["key", "shingles"])

    nodes = broadcast_if_small(nodes.select(F.col("doc_id").alias("_id"), "key"))
    chosen = documents.select("doc_id", "text").join(nodes, F.col("doc_id").eqNullSafe(F.col("_id"))).select("key", "text")
    return chosen.mapInArrow(collect, "key binary, shingles array<long>").where("shingles is not null")


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``root`` of every node of ``links`` (``a``, ``b``); equal roots mean connected nodes.

    Every node moves to its smallest neighbour and edges follow, until none
    are left. Keys are hashes, so few rounds do. Edges shrink in each.
    """
    edges, moves = staged(links.select("a", "b"), "links"), []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = staged(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("key"), F.least("a", "b").alias("root")), "moves")
        moves.append(move)
        for end in ("a", "b"):
            edges = edges.join(move.withColumnRenamed("key", end), end).drop(end).withColumnRenamed("root", end)
        edges = staged(edges.where("a != b").distinct(), "links")
    if not moves:
        return edges.select(F.col("a").alias("key"), F.col("b").alias("root"))
    found = moves[0]
    for move in moves[1:]:
        found = moved(found, move)
    return staged(found, "components")


def moved(found: DataFrame, move: DataFrame) -> DataFrame:
    """``found`` with each root replaced by where ``move`` takes it."""
    to = move.select(F.col("key").alias("root"), F.col("root").alias("_to"))
    return found.join(to, "root", "left").select("key", F.coalesce("_to", "root").alias("root"))


def star_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed edges between buckets' centres and their members."""
    pairs = members.where("key != centre").select("key", "centre").distinct()
    ends = pairs.join(sets, "key").join(sets.select(F.col("key").alias("centre"), F.col("shingles").alias("others")), "centre")
    both, shared = F.size("shingles") + F.size("others"), F.size(F.array_intersect("shingles", "others"))
    near = F.least(F.size("shingles"), F.size("others")) * 100 >= percent * F.greatest(F.size("shingles"), F.size("others"))
    return ends.where(near).where(100 * shared >= percent * (both - shared)).select(F.col("key").alias("a"), F.col("centre").alias("b"))


def rare_first(rows: DataFrame, percent: int) -> DataFrame:
    """The shingles by which the sets of ``rows`` (``key``, ``root``, ``shingles``) can find each other.

    All sets order their shingles from rare to common. Two sets that share
    enough must then share one near the start of both: within the first
    ``size - percent * size`` of the larger set, and within a shorter start,
    marked ``indexed``, of the smaller. A passage that many texts contain comes
    last, so texts that have only that in common don't meet.
    """
    each = rows.select("key", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = each.join(common, "shingle").groupBy("key", "root", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    start = lambda share: F.col("size") - F.ceil(share * F.col("size")).cast("int") + 1
    alone = F.col("size") - F.size("common")  # shingles of no other set come first of all
    share = F.lit(percent) / F.lit(100)
    found = ordered.withColumn("alone", alone).withColumn("common", F.slice("common", 1, F.greatest(F.lit(0), start(share) - F.col("alone"))))
    found = found.select("*", F.posexplode("common").alias("at", "one"))
    return found.select("key", "root", F.col("one.shingle").alias("place"), (F.col("alone") + F.col("at") < start(2 * share / (1 + share))).alias("indexed"))


def remaining_links(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that are in different groups after the stars."""
    rows = members.where("key != centre").select("bucket", "key").join(groups, "key", "left").withColumn("root", F.coalesce("root", "key"))
    divided = rows.groupBy("bucket").agg((F.count(F.lit(1)) > BLOCK_MEMBERS).alias("large"), F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rows = staged(rows.join(divided.select("bucket", "large"), "bucket"), "divided")
    by_bucket = rows.where("not large").select(F.col("bucket").alias("place"), "key", "root", F.lit(True).alias("indexed"))
    by_shingle = rare_first(rows.where("large").select("key", "root").distinct().join(sets, "key"), percent)
    rows = staged(by_bucket.unionByName(by_shingle), "places")

    count = lambda condition: F.count(F.when(condition, 1))
    by_group = rows.groupBy("place", "root").agg(F.count(F.lit(1)).alias("n"), count(F.col("indexed")).alias("i"), F.sum(F.xxhash64("key", "indexed").cast("decimal(38,0)")).alias("names"))
    meeting = by_group.groupBy("place").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("i").alias("i"), F.max(F.struct("n", "root", "i")).alias("largest"), F.sum("names").alias("names"),
    ).where("groups > 1 and i > 0")
    # The same sets often meet in many places; the smallest stands for them wherever this is computed.
    meeting = meeting.groupBy("n", "names").agg(F.min(F.struct("place", "i", "largest")).alias("one")).select("n", "one.*")
    rows = rows.join(meeting, "place").withColumn("inside", F.col("root") == F.col("largest.root"))

    def tiles(outside_asks: bool) -> DataFrame:
        """Sets outside the largest group ask all indexed ones, or those inside ask the indexed ones outside.

        Where all are indexed, the first is enough.
        """
        asking = F.col("n") - F.col("largest.n") if outside_asks else F.col("largest.n")
        asked = F.col("i") if outside_asks else F.col("i") - F.col("largest.i")
        blocks = lambda n: F.ceil(n / BLOCK_MEMBERS).cast("int")
        own = lambda n: F.pmod(F.xxhash64("key"), blocks(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
        some = rows if outside_asks else rows.where((asked > 0) & (F.col("i") < F.col("n")))
        part = lambda rows, part, turn, asks: rows.select("place", F.lit(outside_asks).alias("side"), "key", "root", part.alias("part"), turn.alias("turn"), F.lit(asks).alias("asks"))
        there = some.where(F.col("indexed") & (F.lit(outside_asks) | ~F.col("inside")))
        return part(there, own(asked), every(asking), False).unionByName(part(some.where(F.col("inside") != outside_asks), every(asked), own(asking), True))

    def find(table: pa.Table) -> pa.Table:
        keys, roots = table.column("key").to_pylist(), table.column("root").to_pylist()
        sets_ = [np.asarray(s.values) for s in table.column("shingles").combine_chunks()] if table.num_rows else []
        asks = table.column("asks").to_numpy()
        there = np.flatnonzero(~asks)
        sizes = np.array([len(sets_[i]) for i in there], np.int64)
        index = np.concatenate([sets_[i] for i in there]) if len(there) else np.zeros(0, np.int64)
        order = np.argsort(index, kind="stable")
        index, owner = index[order], np.repeat(np.arange(len(there)), sizes)[order]
        found = []
        for i in np.flatnonzero(asks):
            first, last = np.searchsorted(index, sets_[i]), np.searchsorted(index, sets_[i], side="right")
            if 100 * np.count_nonzero(last > first) < percent * len(sets_[i]):
                continue
            shared = np.bincount(ragged_take(owner, first, last - first), minlength=len(there))
            near = np.flatnonzero(100 * shared >= percent * (sizes + len(sets_[i]) - shared))
            other = {roots[there[j]]: keys[there[j]] for j in near if roots[there[j]] != roots[i]}  # one link to a group is enough
            found += [(keys[i], key) for key in other.values()]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    met = tiles(True).unionByName(tiles(False)).join(sets, "key")
    return met.groupBy("place", "side", "part", "turn").applyInArrow(find, "a binary, b binary").distinct()


def linked_sets(documents: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``signed``, and ``key``, smallest ``doc_id`` and ``root`` of each set; linked sets have equal roots."""
    rows = staged(signed(documents), "signatures")
    nodes = rows.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    spread = rows.where("key is not null").groupBy("key").agg(F.first("buckets").alias("buckets")).select("key", F.explode("buckets").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("centre")).where("n > 1").drop("n")
    members = staged(spread.join(shared, "bucket"), "members")
    sets = staged(sets_of(documents, nodes.join(members.select("key").distinct(), "key", "left_semi")), "shingles")
    groups = components(star_links(members, sets, percent))
    across = staged(remaining_links(members, sets, groups, percent), "links")
    ends = across
    for end in ("a", "b"):
        ends = ends.join(groups.withColumnRenamed("key", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    later = components(ends.where("a != b"))
    joined = nodes.join(groups, "key", "left").select("key", "doc_id", F.coalesce("root", "key").alias("root"))
    named = joined.join(later.select(F.col("key").alias("root"), F.col("root").alias("_to")), "root", "left").withColumn("root", F.coalesce("_to", "root"))
    return rows, staged(named.select("key", "doc_id", "root"), "groups")


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` of the group and ``kept`` marks
    the row that has it. Null, empty and blank texts have no shingles and are
    groups of their own. Rows that repeat a ``doc_id`` with the same text are
    kept together.
    """
    rows, named = linked_sets(documents, percent)
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "root").select("key", "component_id")
    result = rows.join(named, "key", "left").withColumn("component_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def set_keys(texts: pa.Array) -> pa.Array:
    return pa.array([set_key(shingle_set(t.as_py())) for t in texts], pa.binary())


def drop_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows without shingles stay, but only one of exact repeats. An id that is
    null or stands in several rows doesn't tell which row is meant, so the
    texts of such rows are looked at again.
    """
    rows, named = linked_sets(documents, percent)
    first = named.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"))
    stay = staged(first.select(F.col("first.doc_id").alias("_id"), F.col("first.key").alias("_key")), "near-duplicates")
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    by_id = rows.join(stay, same & (F.col("key") == F.col("_key")), "left").groupBy("doc_id").agg(
        F.max(F.col("key").isNotNull() & F.col("_key").isNull()).alias("goes"), (F.col("doc_id").isNull() | (F.count(F.lit(1)) > 1)).alias("unclear"),
    )
    listed = staged(by_id.where("goes or unclear").withColumnRenamed("doc_id", "_id"), "near-duplicates")
    settled = documents.join(broadcast_if_small(listed.select("_id")), same, "left_anti")
    unclear = listed.where("unclear").select("_id")
    if unclear.isEmpty():
        return settled
    again = documents.join(broadcast_if_small(unclear), same, "left_semi").withColumn("_set", F.arrow_udf(set_keys, "binary")("text"))
    with_set = again.where("_set is not null").join(stay, same & (F.col("_set") == F.col("_key")), "left_semi").dropDuplicates(["_set"])
    return settled.unionByName(with_set.drop("_set")).unionByName(again.where("_set is null").drop("_set").distinct())
