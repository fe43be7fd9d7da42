"""Near-duplicate documents by an exact n-gram Jaccard join on a prefix tree.

Each text is a set of word shingles in one global order, frequent shingles
last.  Two sets that are similar enough share a shingle among their first few,
so only documents that share one meet in a task.  There the sets form a trie;
walking it with a set shares the overlap of common beginnings, and a branch is
left as soon as it holds too many foreign shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trinet.llm.batches import map_batches, row_slices, utf8
from trinet.llm.tables import connected_components, join_side, with_fields, write_table
from trinet.llm.words import mix, shingles, word_hashes
from trinet.storage import checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
# Frequent shingles are looked for in about this many texts, and must occur in so many of them.
# They only set the order, so the result doesn't depend on them.
SAMPLED_TEXTS = 10_000
FREQUENT_IN = 4
# Shingles of all sets that a task joins at once.
BLOCK_SHINGLES = 4_000_000
# Sets that share a hub are first told apart by their first shingles, if they are so many at most.
SPLIT_SETS = 2_000

_FREQUENT = np.uint64(1 << 63)


def _sets(rows: pa.RecordBatch, frequent: np.ndarray, place: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as ordered numbers; ``frequent`` ones come last, by ``place``."""
    data, offsets = utf8(rows, "text")
    runs, starts = shingles(*word_hashes(data, offsets), SHINGLE_WORDS)
    number = runs >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, number), len(frequent) - 1)
        number = np.where(frequent[at] == number, place[at] | _FREQUENT, number)
    for start, end in zip(starts[:-1], starts[1:]):
        yield np.unique(number[start:end])


def _set_id(numbers: np.ndarray) -> int:
    """A hash of a whole set."""
    spread = mix(numbers, np.uint64(7))
    return int(mix(np.array([spread.sum(dtype=np.uint64)]), np.bitwise_xor.reduce(mix(numbers, np.uint64(11)), keepdims=True)).view(np.int64)[0])


def _frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that occur in many texts, and their places from rare to frequent.

    The sample is bounded, so the table is too: it has at most a quarter of the
    sample's shingles, and in running text a small part of that.
    """
    none = np.zeros(0, np.uint64)
    share = min(1.0, SAMPLED_TEXTS / max(1, documents.count()))

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                found = [none, *_sets(rows, none, none)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["number"])

    counts = (
        documents.select("text").where(F.rand(seed=3) < share).transform(map_batches, list_shingles, "number bigint")
        .groupBy("number").count().where(F.col("count") >= FREQUENT_IN).toArrow()
    )
    number = counts.column("number").to_numpy().view(np.uint64)
    order = np.lexsort((number, counts.column("count").to_numpy()))
    place = np.empty(len(order), np.uint64)
    place[order] = np.arange(len(order), dtype=np.uint64)
    by_number = np.argsort(number)
    return number[by_number], place[by_number]


def possible_groups(prefixes: list[np.ndarray], sizes: np.ndarray, similarity: int) -> np.ndarray:
    """A label for each set; sets with different labels cannot be similar, however they are connected.

    ``prefixes`` holds the first numbers of each set.  Up to the smaller of two
    last numbers the overlap is known; beyond it, at most the rest of the smaller
    set is shared.
    """
    flat, dense = np.unique(np.concatenate(prefixes), return_inverse=True)
    length = np.array([len(p) for p in prefixes])
    starts = np.cumsum(length) - length
    last = dense[starts + length - 1]
    labels = np.arange(len(prefixes))
    mark = np.zeros(len(flat), bool)
    for i in range(len(prefixes) - 1):
        own, at = dense[starts[i] : starts[i] + length[i]], starts[i + 1]
        mark[own] = True
        both = np.add.reduceat(mark[dense[at:]], starts[i + 1 :] - at, dtype=np.int64)
        mark[own] = False
        passed = np.add.reduceat(dense[at:] <= last[i], starts[i + 1 :] - at, dtype=np.int64)
        own_passed = np.searchsorted(own, last[i + 1 :], side="right")
        most = both + np.minimum(sizes[i] - own_passed, sizes[i + 1 :] - passed)
        near = (both > 0) & (most * (100 + similarity) >= similarity * (sizes[i] + sizes[i + 1 :]))
        joined = np.unique(np.r_[labels[i], labels[i + 1 :][near]])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
    return labels


def _at(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``documents`` that ``wanted`` names by at_id and at_key, with its other columns."""
    same = F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.col("text_key") == F.col("at_key"))
    return documents.join(join_side(wanted), same)


def _near_in_size(members: DataFrame, similarity: int) -> DataFrame:
    """Split each hub where its sets, in order of size, leave a gap too wide for similar sets.

    Only sizes are moved here, so that most sets that share a shingle by chance are told
    apart before anything longer is sent.
    """
    by_size = Window.partitionBy("hub").orderBy("n")
    gap = F.coalesce((F.lag("n").over(by_size) * 100 < F.col("n") * similarity).cast("int"), F.lit(0))
    part = Window.partitionBy("hub", "part")
    return (
        members.withColumn("gap", gap).withColumn("part", F.sum("gap").over(by_size))
        .withColumn("first", F.min("set_id").over(part)).withColumn("last", F.max("set_id").over(part))
        .where("first < last").withColumn("hub", F.col("first")).select(*members.columns).distinct()
    )


def _split_hubs(members: DataFrame, described: DataFrame, similarity: int) -> DataFrame:
    """Split the sets of each hub into groups that may hold similar sets; each has a hub of its own.

    Hubs with too many sets for this stay whole.
    """
    few = members.groupBy("hub").agg((F.count("*") <= SPLIT_SETS).alias("few"))
    members = checkpoint(members.join(few, "hub"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, held = None, []

        def groups() -> pa.RecordBatch:
            ids, sizes = (np.array([row[c] for row in held], np.int64) for c in ("set_id", "n"))
            prefixes = [np.array(row["prefix"], np.int32).view(np.uint32) for row in held]
            _, group, count = np.unique(
                possible_groups(prefixes, sizes, similarity), return_inverse=True, return_counts=True
            )
            first = np.full(len(count), np.iinfo(np.int64).max)
            np.minimum.at(first, group, ids)
            kept = count[group] > 1
            return pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (first[group], ids)], ["hub", "set_id"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["hub"] != hub:
                    if held:
                        yield groups()
                    hub, held = row["hub"], []
                held.append(row)
        if held:
            yield groups()

    # Half of each number is enough here: it keeps the order, and a clash only makes sets look nearer.
    short = F.transform("prefix", lambda x: F.when(x < 0, x.bitwiseAND(2**31 - 1) - 2**31).otherwise(F.shiftright(x, 32)).cast("int"))
    wanted = members.where("few").select("hub", "at_id", "at_key")
    rows = _at(described, wanted).select("hub", "set_id", "n", short.alias("prefix"))
    parts = rows.repartition("hub").sortWithinPartitions("hub").transform(map_batches, split, "hub bigint, set_id bigint")
    return checkpoint(parts.union(members.where("NOT few").select("hub", "set_id")).distinct())


def similar_sets(sets: list[np.ndarray], similarity: int, joined: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of ``similarity`` per cent or more.

    Pairs already connected by other links are passed over.  ``joined`` may name
    for each set a group that is connected beforehand.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    flat, dense = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.cumsum([0, *map(len, sets)])
    trie = [dense[cuts[i] : cuts[i + 1]] for i in order]
    # The trie as its sorted paths: each shares its first nodes with the path before.
    shared = [0] * len(trie)
    for i in range(1, len(trie)):
        n = min(len(trie[i - 1]), len(trie[i]))
        differs = trie[i - 1][:n] != trie[i][:n]
        shared[i] = int(differs.argmax()) if differs.any() else n
    parent = list(range(len(trie)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    if joined:
        first: dict[int, int] = {}
        for i, j in enumerate(order):
            parent[i] = root(first.setdefault(joined[j], i))
    apart = len({root(i) for i in range(len(trie))})
    links = []
    mark = np.zeros(len(flat), bool)
    overlap = np.zeros(max(map(len, trie)) + 1, np.int64)
    for i, own in enumerate(trie):
        if apart == 1:
            break
        mark[own] = True
        # A similar set has at most this many shingles that the own set lacks.
        foreign = len(own) * (100 - similarity) // similarity
        valid, dead = 0, None  # depth to which ``overlap`` holds; depth from which the branch is left
        for j in range(i + 1, len(trie)):
            valid = min(valid, shared[j])
            if dead is not None:
                if shared[j] >= dead:
                    continue
                dead = None
            other = trie[j]
            small, large = sorted((len(own), len(other)))
            if small * 100 < large * similarity or root(i) == root(j):
                continue
            np.cumsum(mark[other[valid:]], out=overlap[valid + 1 : len(other) + 1])
            overlap[valid + 1 : len(other) + 1] += overlap[valid]
            both = int(overlap[len(other)])
            if len(other) - both > foreign:
                depth = np.arange(valid, len(other) + 1)
                dead = valid + int((depth - overlap[valid : len(other) + 1] > foreign).argmax())
            elif both * 100 >= (len(own) + len(other) - both) * similarity:
                links.append((order[i], order[j]))
                parent[root(j)] = root(i)
                apart -= 1
            valid = len(other)
        mark[own] = False
    return links


def _join_blocks(spelled: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between the sets of each task; spelled: task, set_id, joined, numbers."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, {}

        def links() -> pa.RecordBatch:
            ids = list(held)
            found = similar_sets(
                [np.frombuffer(held[k][0], np.uint64) for k in ids], similarity, [held[k][1] for k in ids]
            ) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[p[side]] for p in found], pa.int64()) for side in (0, 1)], ["a", "b"]
            )

        for batch in batches:
            for row in batch.to_pylist():
                if row["task"] != task:
                    if held:
                        yield links()
                    task, held = row["task"], {}
                held[row["set_id"]] = (row["numbers"], row["joined"])
        if held:
            yield links()

    return spelled.repartition("task").sortWithinPartitions("task").transform(map_batches, join, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          similarity: int = SIMILARITY, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per document: its id, n_shingles, component_id (the smallest id in its group), text_key and group_key.

    Documents are linked when the Jaccard similarity of their sets of 5-word
    shingles is ``similarity`` per cent or more; a group is what links connect.  A
    text of fewer words is one shingle.  Texts that are null or without words have
    none and are linked with nothing.  Every row gets a row; rows that repeat an id
    are documents of their own, and null ids count only where a group has no other.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    documents = documents.withColumn("text_key", F.xxhash64("text"))
    order = documents.sparkSession.sparkContext.broadcast(_frequent_shingles(documents))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                ids, sizes, prefixes = [], [], []
                for numbers in _sets(rows, *order.value):
                    n = len(numbers)
                    ids.append(_set_id(numbers) if n else None)
                    sizes.append(n)
                    prefixes.append(numbers[: n - -(-n * similarity // 100) + 1 if n else 0].view(np.int64))
                prefix = pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, prefixes)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *prefixes])
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), prefix],
                    ["doc_id", "text_key", "set_id", "n", "prefix"],
                )

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                numbers = pa.array([s.tobytes() for s in _sets(rows, *order.value)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("task", "set_id", "joined")), numbers], ["task", "set_id", "joined", "numbers"]
                )

    def links_within(tasks: DataFrame) -> DataFrame:
        """Links between the sets that share a task, each spelled out from a text that has it."""
        rows = _at(documents, tasks.join(sets, "set_id")).select("task", "set_id", "joined", "text")
        spelled = rows.transform(map_batches, spell_out, with_fields(rows.drop("text"), "numbers binary"))
        return checkpoint(_join_blocks(spelled, similarity))

    kind = dict(documents.dtypes)["doc_id"]
    described = write_table(documents.transform(map_batches,
        describe, f"doc_id {kind}, text_key bigint, set_id bigint, n bigint, prefix array<bigint>"
    ), "sets")
    # Equal sets are one from here on, and one text stands for them.
    place = F.min(F.struct("doc_id", "text_key")).alias("place")
    sets = checkpoint(
        described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("n").alias("n"), place)
        .select("set_id", "n", F.col("place.doc_id").alias("at_id"), F.col("place.text_key").alias("at_key"))
    )
    # All sets with a common first shingle belong to the hub of that shingle, the smallest of them.
    # The shingles are the bulk of what is moved, so they are moved once.
    same_key = Window.partitionBy("key")
    keys = described.select(F.explode("prefix").alias("key"), "set_id")
    hubs = keys.withColumn("hub", F.min("set_id").over(same_key)).withColumn("last", F.max("set_id").over(same_key))
    members = _near_in_size(hubs.where("hub < last").select("hub", "set_id").distinct().join(sets, "set_id"), similarity)
    members = _split_hubs(members, described, similarity).join(sets.select("set_id", "n"), "set_id")

    # The sets of a hub that are too many for one task are joined in blocks, each with the hub.
    blocks = F.ceil(F.sum("n") / block_shingles).cast("int")
    split = members.groupBy("hub").agg(blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    members = members.join(split, "hub").withColumn("block", block)
    own = members.where("set_id <> hub").select("hub", "block", "set_id")
    with_hub = split.select("hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("hub").alias("set_id"))
    tasks = own.unionByName(with_hub).select(F.struct("hub", "block").alias("task"), "set_id")
    links = links_within(tasks.withColumn("joined", F.col("set_id")))
    groups = connected_components(links)

    # Of a hub with several blocks, what isn't connected to it yet meets every other block.
    large = members.where("blocks > 1")
    if not large.isEmpty():
        groups = groups.withColumnRenamed("node", "set_id")
        named = large.join(groups, "set_id", "left").withColumn("joined", F.coalesce("component", "set_id"))
        hub = groups.select(F.col("set_id").alias("hub"), F.col("component").alias("hub_component"))
        named = checkpoint(named.join(hub, "hub", "left").drop("component"))
        loose = named.where(~F.col("joined").eqNullSafe(F.coalesce("hub_component", "hub")) & (F.col("set_id") != F.col("hub")))
        parts = loose.groupBy("hub").agg(blocks.alias("parts"))
        loose = loose.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("parts")).cast("int"))
        everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        tasks = loose.select("hub", everywhere.alias("block"), "part", "set_id", "joined").union(
            named.join(parts, "hub").select(
                "hub", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "set_id", "joined"
            )
        ).select(F.struct("hub", "block", "part").alias("task"), "set_id", "joined")
        groups = connected_components(links.union(links_within(tasks)))

    group = F.coalesce("component", "set_id")
    named = described.select("doc_id", F.col("n").alias("n_shingles"), "text_key", "set_id").join(
        groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left"
    ).select("doc_id", "n_shingles", "text_key", group.alias("group_key"))
    smallest = named.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "group_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", "group_key"
    )
