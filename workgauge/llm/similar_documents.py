"""Join documents whose word shingles overlap, and find the groups they form.

A token-group matrix keeps most documents out of the comparison.  Documents are
dealt into groups, every group stores the union of its shingles, and a document
whose shingles are too often missing from all other texts cannot reach the
threshold with any of them.  The few that remain are grouped by the rare
shingles they share, so that every linked pair meets in one group; there the
overlap with the union of the rest of the group is bounded again, and only
documents that still qualify are opened.

Links are never listed as pairs: inside a group a search walks from document to
document over those not reached yet, so thousands of near copies cost little
more than one pass each.
"""

from __future__ import annotations

import uuid
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.llm import shared_hashes, words
from workgauge.llm.components import components
from workgauge.llm.tables import PART_BYTES, table
from workgauge.session import materialize, work_dir

# One shingle in so many takes part in the first bound; misses among them alone can rule a text out.
SAMPLE = 3
# Documents compared in one task; larger groups are split.
BLOCK_DOCS = 20_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes per text; fewer words than ``width`` count as one shingle."""
    out = []
    for _, piece in words.chunks(texts):
        found = words.scan(piece, fold_case=True)
        starts, hashes = words.spans(found, width)
        sets = [np.unique(x) for x in np.split(hashes, np.searchsorted(starts, found.first[1:-1]))]
        for n in range(1, width):
            starts, hashes = words.spans(found, n)
            for i in np.flatnonzero(found.counts == n):
                at = np.searchsorted(starts, found.first[i])
                sets[i] = words.mix(hashes[at:at + 1] + np.uint64(n))
        out += sets
    return out


def needed(n, percent: int):
    """Shingles that a set of ``n`` must share with any partner."""
    return -(-n * percent // 100)


def opened(docs: DataFrame, width: int, percent: int, part_bytes: int) -> DataFrame:
    """``doc_id, n_shingles`` of every document, and ``key`` and ``shingles`` where it may have a link."""
    parted, parts = shared_hashes.deal_parts(docs, "doc_id", "text", ["doc_id", "text"], part_bytes)
    sampled = lambda x: x[x % np.uint64(SAMPLE) == 0]

    def union(rows: pa.Table) -> np.ndarray:
        sets = [sampled(x) for x in shingle_sets(rows.column("text").combine_chunks(), width)]
        return np.unique(np.concatenate(sets))

    def bound(rows: pa.Table, flags: pa.Table) -> pa.Table:
        sets = shingle_sets(rows.column("text").combine_chunks(), width)
        some = [sampled(x) for x in sets]
        known, which, times = np.unique(np.concatenate(some), return_inverse=True, return_counts=True)
        alone = ~(shared_hashes.read_flags(flags, len(known)) | (times > 1))[which]
        sizes = np.array([len(x) for x in sets])
        misses = np.diff(np.concatenate(([0], np.cumsum(alone)))[np.concatenate(([0], np.cumsum([len(x) for x in some])))])
        able = (sizes > 0) & (misses <= sizes - needed(sizes, percent))
        data = [x.tobytes() if ok else None for x, ok in zip(sets, able.tolist(), strict=True)]
        return pa.table({
            "doc_id": rows.column("doc_id"),
            "n_shingles": pa.array(sizes, pa.int64()),
            "key": pa.array([x and blake2b(x, digest_size=16).digest() for x in data], pa.binary()),
            "shingles": pa.array(data, pa.binary()),
        })

    flags = shared_hashes.flag_shared(parted, parts, union)
    return parted.groupBy("part").cogroup(flags.groupBy("part")).applyInArrow(
        bound, "doc_id long, n_shingles long, key binary, shingles binary")


def count_holders(parted: DataFrame, ranges: int) -> DataFrame:
    """Per part and hash range, how many sets hold each shingle, in the order of the part's sorted shingles.

    Parts send each shingle once with its own count, so a shingle in a third of
    all sets is no more work than any other.
    """

    def send(rows: pa.Table) -> pa.Table:
        found, times = np.unique(np.concatenate(read_sets(rows)), return_counts=True)
        at = shared_hashes.cuts(found, ranges)
        full = np.flatnonzero(np.diff(at)).tolist()
        return pa.table({
            "range": pa.array(full, pa.int32()),
            "part": pa.array([rows.column("part")[0].as_py()] * len(full), pa.int32()),
            "shingles": pa.array([found[at[i]:at[i + 1]].tobytes() for i in full], pa.binary()),
            "holders": pa.array([times[at[i]:at[i + 1]].astype(np.uint32).tobytes() for i in full], pa.binary()),
        })

    def add(rows: pa.Table) -> pa.Table:
        sent = read_sets(rows)
        _, which = np.unique(np.concatenate(sent), return_inverse=True)
        own = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("holders")])
        total = np.minimum(np.bincount(which, own), 2**32 - 1).astype(np.uint32)[which]
        back = np.split(total, np.cumsum([len(x) for x in sent])[:-1])
        return pa.table({"part": rows.column("part"), "range": rows.column("range"),
                         "holders": pa.array([x.tobytes() for x in back], pa.binary())})

    sent = parted.select("part", "shingles").groupBy("part").applyInArrow(
        lambda rows: send(rows), "range int, part int, shingles binary, holders binary")
    return sent.groupBy("range").applyInArrow(lambda rows: add(rows), "part int, range int, holders binary")


def read_sets(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, key``: the rarest shingles of each set, so many that linked sets have one in common."""
    size = sets.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    parted = sets.select("key", "shingles", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part"))

    def pick(rows: pa.Table, counts: pa.Table) -> pa.Table:
        own = read_sets(rows)
        known = np.unique(np.concatenate(own))
        ordered = sorted(zip(counts.column("range").to_pylist(), counts.column("holders").to_pylist(), strict=True))
        holders = np.frombuffer(b"".join(x for _, x in ordered), np.uint32)
        if len(holders) != len(known):
            raise ValueError(f"counts of {len(holders)} shingles came back for a part with {len(known)}")
        keys, rare = [], []
        for key, x in zip(rows.column("key").to_pylist(), own, strict=True):
            held = holders[np.searchsorted(known, x)]
            order = np.lexsort((x, held))[:len(x) - int(needed(len(x), percent)) + 1]
            rare.append(x[order[held[order] > 1]])
            keys += [key] * len(rare[-1])
        return pa.table({"shingle": pa.array(np.concatenate(rare).view(np.int64)), "key": pa.array(keys, pa.binary())})

    return parted.groupBy("part").cogroup(count_holders(parted, parts).groupBy("part")).applyInArrow(
        lambda rows, counts: pick(rows, counts), "shingle long, key binary")


def ranges_of(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges one after another."""
    begins = np.cumsum(sizes) - sizes
    return np.repeat(starts - begins, sizes) + np.arange(sizes.sum())


def linked(rows: pa.Table, percent: int) -> pa.Table:
    """Edges that connect the linked sets of one group: each set and the one its search began with."""
    keys, sets = rows.column("key").to_pylist(), read_sets(rows)
    sizes = np.array([len(x) for x in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    first, owner = np.concatenate(([0], np.cumsum(sizes))), np.repeat(np.arange(len(sets)), sizes)
    # The union of the rest of the group bounds a set's overlap with any member.
    overlap = np.add.reduceat((times > 1)[shingle].astype(np.int64), first[:-1])
    waiting = overlap >= needed(sizes, percent)
    # Linked sets share one of their rarest shingles, so a search opens only sets found by those.
    rare = np.lexsort((shingle, times[shingle], owner))[ranges_of(first[:-1], sizes - needed(sizes, percent) + 1)]
    rare = rare[waiting[owner[rare]] & (times[shingle[rare]] > 1)]
    rare_first = np.searchsorted(owner[rare], np.arange(len(sets) + 1))
    by_shingle = rare[np.argsort(shingle[rare], kind="stable")]
    held = np.zeros(len(times), bool)
    edges: list[tuple[bytes, bytes]] = []
    left = listed = int(waiting.sum())
    posted = np.searchsorted(shingle[by_shingle], np.arange(len(times) + 1))
    for root in np.argsort(sizes - overlap, kind="stable").tolist():
        if not waiting[root]:
            continue
        waiting[root] = False
        left -= 1
        ahead = [root]
        while ahead and left:
            if left < listed // 2:  # most of those listed have been reached
                by_shingle, listed = by_shingle[waiting[owner[by_shingle]]], left
                posted = np.searchsorted(shingle[by_shingle], np.arange(len(times) + 1))
            x = ahead.pop()
            own = shingle[rare[rare_first[x]:rare_first[x + 1]]]
            near = owner[by_shingle[ranges_of(posted[own], posted[own + 1] - posted[own])]]
            near = np.unique(near[waiting[near]])
            if not len(near):
                continue
            own = shingle[first[x]:first[x + 1]]
            held[own] = True
            found = held[shingle[ranges_of(first[near], sizes[near])]].astype(np.int64)
            held[own] = False
            common = np.add.reduceat(found, np.cumsum(sizes[near]) - sizes[near])
            near = near[100 * common >= percent * (sizes[x] + sizes[near] - common)]
            waiting[near] = False
            left -= len(near)
            ahead += near.tolist()
            edges += [(keys[i], keys[root]) for i in near.tolist()]
    return pa.table({"a": pa.array([a for a, _ in edges], pa.binary()), "b": pa.array([b for _, b in edges], pa.binary())})


def link_sets(sets: DataFrame, percent: int, block_docs: int) -> DataFrame:
    """Edges ``a, b`` between set keys that connect exactly the sets connected by links.

    A group of more than ``block_docs`` sets is cut into blocks.  After each
    block is searched, one member of its largest cluster meets those of the
    other blocks.  What is still apart from the group's main cluster then meets
    the sets of every block that share one of its rare shingles, so each link
    has both its ends in some task.
    """
    rare = materialize(rare_shingles(sets, percent))
    leads = rare.groupBy("shingle").agg(F.min("key").alias("b"), F.count("*").alias("n")).filter("n > 1")
    groups = components(rare.join(leads, "shingle").select(F.col("key").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block_docs).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").select(
        F.col("node").alias("key"), F.col("component").alias("group"), "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    search = lambda rows: rows.groupBy("group", "block").applyInArrow(lambda t: linked(t, percent), "a binary, b binary")
    members = placed.join(sets.select("key", "shingles"), "key")
    edges = materialize(search(members.select("group", "block", "key", "shingles")))
    large = placed.filter("blocks > 1")
    if large.isEmpty():
        return edges
    named = lambda found: large.join(components(found).withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    clusters = named(edges).groupBy("group", "block", "component").agg(F.count("*").alias("n"))
    heads = clusters.groupBy("group", "block").agg(F.max(F.struct("n", "component")).alias("top"))
    heads = heads.select("group", F.lit(0).alias("block"), F.col("top.component").alias("key"))
    edges = materialize(edges.union(search(heads.join(sets.select("key", "shingles"), "key"))))
    clusters = named(edges)
    main = (clusters.groupBy("group", "component").agg(F.count("*").alias("n"))
            .groupBy("group").agg(F.max(F.struct("n", "component")).alias("top")))
    apart = clusters.join(main, "group").filter(F.col("component") != F.col("top.component")).select("key")
    return edges.union(search(meetings(apart, large.select("group", "block", "key"), rare, block_docs)
                              .join(sets.select("key", "shingles"), "key")))


def meetings(apart: DataFrame, placed: DataFrame, rare: DataFrame, block_docs: int) -> DataFrame:
    """``group, block, key``: tasks in which each set of ``apart`` meets all sets it may be linked with.

    A set visits only blocks where one of its rare shingles is held, and meets
    only their holders.  Visitors of a block are dealt over several tasks when there are
    many, so no task holds more than about twice ``block_docs`` sets.
    """
    held = materialize(placed.join(rare, "key"))
    asked = materialize(apart.join(rare, "key"))
    visits = materialize(asked.join(held.select("group", "block", "shingle").distinct(), "shingle")
                         .select("group", "block", "key").distinct())
    hosts = held.join(asked.select("shingle").distinct(), "shingle", "left_semi").select("group", "block", "key").distinct()
    turns = visits.groupBy("group", "block").agg(F.ceil(F.count("*") / block_docs).cast("int").alias("turns"))
    visits = visits.join(turns, ["group", "block"]).withColumn("turn", F.pmod(F.xxhash64("key"), "turns").cast("int"))
    hosts = hosts.join(turns, ["group", "block"]).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    task = F.struct("block", "turn").alias("block")
    return visits.select("group", task, "key").union(hosts.select("group", task, "key")).distinct()


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text",
                      part_bytes: int = PART_BYTES, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id``.

    Texts link when their shingle sets (words with A to Z in lower case) have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    id that links lead to.  Null and empty texts have no shingles and no links.
    A text without an id links like the others; where no text of a component
    has an id, ``component_id`` is null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    path = f"{work_dir(spark)}/similar-documents/{uuid.uuid4().hex}"
    opened(source, width, percent, part_bytes).write.parquet(path)
    rows = spark.read.parquet(path)
    # Copies of one set are one node of the graph; any of them can stand for all.
    able = rows.filter("key is not null")
    nodes = able.groupBy("key").agg(F.min("doc_id").alias("least"))
    sets = able.groupBy("key").agg(F.first("shingles").alias("shingles"))
    found = components(link_sets(sets, percent, block_docs))
    named = materialize(nodes.select("key", "least").join(found, F.col("key") == F.col("node"), "left")
                        .select("key", "least", F.coalesce("component", "key").alias("component")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = named.join(least, "component").select("key", "component_id")
    return rows.select("doc_id", "n_shingles", "key").join(ids, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near copies in ``documents``: four-word shingles, Jaccard similarity of 0.85 or more."""
    return similar_documents(table(spark, tables_dir, "documents"))
