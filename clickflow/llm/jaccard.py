"""Link all documents whose sets of word shingles are similar, exactly, with a size-aware join.

Two sets with a Jaccard similarity of at least ``t`` differ in few shingles, and
the bound grows with their size. Small sets, whose bound is 0 or 1, list every
subset with that many shingles left out: similar sets share one. Large sets are
dealt by hash into more groups than can differ, and each group enters an
inverted list: similar sets share several lists. Which way a size class goes is decided
by the number of its subsets. Sets that share anything are compared in full, but
those in a long list only with its most central set, and with others that differ
from that one in the same shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import settled, table
from clickflow.llm.components import components
from clickflow.llm.parts import (
    ASKED, PART_BYTES, among, answered, distinct, flags, in_other_parts, in_parts, mixed, packed, text_bytes, windows,
)
from clickflow.llm.passages import word_bounds, word_hashes
from clickflow.session import ship_package

#: A size class lists subsets if its smallest sets have fewer than so many; beyond, inverted lists cost less.
MOST_SUBSETS = 64
#: Sets in one tile of a comparison.
TILE = 256
#: Shingles that a comparison holds at once.
COLUMNS = 8_192


class SizeClasses:
    """Size classes such that similar sets are in one class or in neighbouring ones."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.lows = [1]
        while self.lows[-1] < 2**40:
            self.lows.append(self.lows[-1] * 100 // percent + 1)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, sizes, side="right") - 1

    def differing(self, number: int) -> int:
        """Most shingles that are in only one of two similar sets up to this class."""
        return (100 - self.percent) * 2 * (self.lows[number + 1] - 1) // (100 + self.percent)


def shingle_sets(table: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a part's documents in order, the sorted distinct shingle hashes of all, and where each set starts."""
    ids, data, starts = text_bytes(table)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    begin, end, doc = word_bounds(data, starts)
    hashes = word_hashes(data, begin, end)
    bounds = np.searchsorted(doc, np.arange(len(ids) + 1))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        width = min(words, b - a)
        sets.append(distinct(windows(hashes[a:b], width) + np.uint64(width)) if width else hashes[:0])
    sizes = np.array([len(s) for s in sets], np.int64)
    return ids, np.concatenate(sets) if sets else hashes[:0], np.concatenate([[0], np.cumsum(sizes)])


def shared_keys(shingles: np.ndarray, bounds: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, ...]:
    """Keys of all sets, the list that each key belongs to, and how many keys each list can spare.

    Lists ``3 * i`` to ``3 * i + 2`` are those of set ``i``. Of two similar sets,
    one list each has at least one more key in common than it can spare.
    """
    sizes = np.diff(bounds)
    owner, spread = np.repeat(np.arange(len(sizes)), sizes), mixed(shingles + np.uint64(11))
    keys, owners, spare = [], [], np.zeros(3 * len(sizes), np.int64)
    for step in (0, 1):
        number = classes.of(np.maximum(sizes, 1)) + step
        differing = np.array([classes.differing(n) for n in range(int(number.max(initial=0)) + 1)])
        salt = mixed(number.astype(np.uint64) + np.uint64(101))
        total = np.zeros(len(sizes), np.uint64)
        np.add.at(total, owner, spread)
        # The class decides, not the set: similar sets must be listed in the same way.
        small = (differing[number] <= 1) & (np.array(classes.lows)[number] < MOST_SUBSETS) & (sizes > 0)
        keys.append(mixed(total + salt)[small])
        owners.append(3 * np.flatnonzero(small) + step)
        some = small[owner] & (differing[number] == 1)[owner]
        keys.append(mixed(total[owner] - spread + salt[owner])[some])
        owners.append(3 * owner[some] + step)
        # One group more than can differ, and some to spare for those that stay empty.
        large = ~small & (sizes > 0)
        groups = np.where(large, differing[number] + 3 + differing[number] * 3 // 10, 0)
        offset = np.concatenate([[0], np.cumsum(groups)])
        some = large[owner]
        at = offset[owner[some]] + (spread[some] % np.maximum(groups, 1).astype(np.uint64)[owner[some]]).astype(np.int64)
        sums, filled = np.zeros(offset[-1], np.uint64), np.zeros(offset[-1], bool)
        np.add.at(sums, at, spread[some])
        filled[at] = True
        group_owner = np.repeat(np.arange(len(sizes)), groups)
        place = (np.arange(offset[-1]) - offset[group_owner]).astype(np.uint64)
        keys.append(mixed(sums + mixed(place + salt[group_owner]))[filled])
        owners.append(3 * group_owner[filled] + step)
        # Where so many groups are empty that similar sets might agree on empty ones only, all such sets share a key.
        empty = np.bincount(group_owner[~filled], minlength=len(sizes))
        agreeing = groups - differing[number] - empty
        odd = large & (agreeing <= 0)
        keys.append(salt[odd])
        owners.append(3 * np.flatnonzero(odd) + 2)
        spare[step::3] = np.where(large, np.maximum(agreeing - 1, 0), 0)
    return np.concatenate(keys), np.concatenate(owners), spare


def without_spare(keys: np.ndarray, lists: np.ndarray, spare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop as many keys of each list as it can spare, the largest first, from keys that some other set has.

    All sets drop in one order, so similar sets still have a key in common, while
    sets that only share a passage have too few common keys to keep any.
    """
    order = np.lexsort((keys, lists))
    keys, lists = keys[order], lists[order]
    counts = np.bincount(lists, minlength=len(spare))
    rank = np.arange(len(lists)) - (np.cumsum(counts) - counts)[lists]
    kept = rank < (counts - spare)[lists]
    return keys[kept], lists[kept] // 3


def linked(sets: list[np.ndarray], split: int, percent: int) -> np.ndarray:
    """For each set the first one that it is connected with.

    Sets before ``split`` are compared with those after it, or all with all if it is 0.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    before = np.bincount(column[owner < split], minlength=len(count))
    useful = (before > 0) & (before < count) if split else count > 1
    number = np.cumsum(useful) - 1
    keep = useful[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        member = np.zeros((len(sets), min(COLUMNS, int(number[-1]) + 1 - start)), np.float32)
        member[owner[a:b], column[a:b] - start] = 1
        if split:
            common[:split, split:] += member[:split] @ member[split:].T
        else:
            common += member @ member.T
    shared = common.astype(np.int64)
    similar = (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)) & (shared > 0)
    similar |= similar.T
    np.fill_diagonal(similar, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(similar, label[None, :], len(sets)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def differences(members: np.ndarray, leader: np.ndarray, percent: int) -> tuple[bool, np.ndarray, np.ndarray, bool]:
    """Whether a set is similar to ``leader``, and by which shingles it finds the similar sets that are not.

    These are shingles that only the set has, and shingles that only the leader has;
    the last value says whether the latter also matter to sets that list them all.

    Let ``x`` be a set that is not similar to the leader, and ``y`` one that is
    similar to ``x``. Without a common shingle outside the leader, ``x`` would be
    at least as similar to the leader as to ``y``, unless both lack more of the
    leader's shingles than ``y`` has others. So ``y`` may leave out that many.
    Sets far from the leader have several others in common and may leave out all but one.
    """
    known = among(members, leader)
    own, shared = members[~known], int(known.sum())
    similar = 100 * shared >= percent * (len(own) + len(leader))
    common = -(-percent * len(members) // 100) - shared
    if common > 0:
        return similar, own[: len(own) - common + 1], leader[:0], False
    lacking = leader[~among(leader, members)]
    shorter = len(lacking) > len(own)
    return similar, own, lacking[: max(0, len(lacking) - len(own))] if similar else lacking, shorter


def around_leaders(listed: DataFrame, sets: DataFrame, percent: int, longest: int = TILE) -> tuple[DataFrame, DataFrame | None]:
    """Replace the keys that more than ``longest`` sets have; also return links ``a``, ``b`` found on the way.

    All sets with such a key are compared with one of them, the leader, which has
    the most company. Those similar to it are linked. Any other similar
    pair shares one of the :func:`differences` from the leader, which become the
    new keys. So many near copies of a text cost as many comparisons, not all pairs.
    """
    crowds = settled(listed.groupBy("key").agg(F.count("*").alias("held")).filter(F.col("held") > longest), "long-lists")
    if crowds.isEmpty():
        return listed, None
    crowded = settled(listed.join(crowds, "key"), "crowded-keys")
    company = crowded.groupBy("doc_id").agg(F.sum("held").alias("company"))
    leaders = crowded.join(company, "doc_id").groupBy("key").agg(F.max(F.struct("company", "doc_id"))["doc_id"].alias("leader"))
    led = settled(crowded.join(leaders, "key").select("leader", "doc_id").distinct(), "led-sets")
    # Near copies also share shorter lists. If most sets of a list have one leader, the others get it too.
    others = listed.join(crowds, "key", "left_anti")
    most = F.max(F.struct("led", "leader")).alias("most")
    most = others.join(led, "doc_id").groupBy("key", "leader").agg(F.count("*").alias("led")).groupBy("key").agg(most)
    held = others.groupBy("key").agg(F.count("*").alias("held")).filter("held > 1")
    covered = settled(most.join(held, "key").filter("2 * most.led > held").select("key", "most.leader"), "led-keys")
    others = others.join(covered, "key", "left_anti").select("doc_id", "key")
    led = led.union(listed.join(covered, "key").select("leader", "doc_id")).filter("leader <> doc_id").distinct()
    slices = F.ceil(F.col("followers") / TILE)
    sizes = led.groupBy("leader").agg(F.count("*").alias("followers")).select("leader", slices.alias("slices"))
    dealt = led.join(sizes, "leader").select("leader", "doc_id", F.pmod(F.xxhash64("doc_id"), "slices").alias("slice"))
    # The leader is in each slice.
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice")
    dealt = dealt.union(sizes.select("leader", F.col("leader").alias("doc_id"), each))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        leader = key[0].as_py()
        rows = sorted(zip(table.column("doc_id").to_pylist(), table.column("shingles").to_pylist()))
        first = np.frombuffer(next(s for i, s in rows if i == leader), np.uint64)
        salt = mixed(np.array([leader], np.int64).view(np.uint64) + np.uint64(17))
        found = []
        for i, s in rows:
            similar, own, lacking, shorter = differences(np.frombuffer(s, np.uint64), first, percent)
            keys = [mixed(own + salt).view(np.int64), mixed(lacking + mixed(salt)).view(np.int64)]
            found.append((i, leader, similar, *keys, shorter))
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_())
        names = ["a", "b", "similar", "own", "lacking", "shorter"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

    schema = "a long, b long, similar boolean, own array<long>, lacking array<long>, shorter boolean"
    compared = settled(dealt.join(sets, "doc_id").groupBy("leader", "slice").applyInArrow(compare, schema), "compared-with-leaders")
    rows = compared.select(F.col("a").alias("doc_id"), "similar", "own", "lacking", "shorter")
    own = rows.select("doc_id", F.explode("own").alias("key"), "similar", F.lit(True).alias("matters"))
    lacking = rows.select("doc_id", F.explode("lacking").alias("key"), "similar", F.col("shorter").alias("matters"))
    keys = own.union(lacking)
    # Sets that are all similar to the leader are linked already.
    needed = keys.groupBy("key").agg(F.bool_or("matters").alias("matters"), F.bool_and("similar").alias("done"))
    keys = keys.join(needed.filter("matters and not done").select("key"), "key").select("doc_id", "key").distinct()
    return others.union(keys), compared.filter("similar").select("a", "b")


def meetings(listed: DataFrame, size: int) -> DataFrame:
    """Deal sets into tiles, and list each set under every pair of tiles in which it meets one that shares a key.

    ``listed`` has a row for each ``doc_id`` and ``key``, ``size`` is the number of
    sets. Sets go into the same tile as the one that they share most keys with, so
    few pairs of tiles meet. Sets that are only connected through others never meet.
    """
    # Of keys that the same sets have, one is enough.
    holders = F.bit_xor(F.xxhash64("doc_id")).alias("holders")
    lists = listed.groupBy("key").agg(F.count("*").alias("held"), F.min("doc_id").alias("hub"), holders)
    lists = lists.filter("held > 1").groupBy("held", "hub", "holders").agg(F.min("key").alias("key"), F.count("*").alias("keys"))
    shared = settled(listed.join(lists.select("key", "hub", "keys"), "key"), "shared-keys")

    hubs = shared.groupBy("doc_id", "hub").agg(F.sum("keys").alias("keys"))
    near = hubs.groupBy("doc_id").agg(F.min(F.struct(-F.col("keys"), "hub"))["hub"].alias("hub"))
    around = near.groupBy("hub").agg(F.count("*").alias("around"))
    # Small neighbourhoods share a tile, large ones fill several.
    slices = F.ceil(F.col("around") / TILE)
    own = F.xxhash64("hub", F.pmod(F.xxhash64("doc_id"), slices))
    tile = F.when(F.col("around") > TILE // 4, own).otherwise(F.pmod(F.xxhash64("hub"), F.lit(size // TILE + 1)))
    placed = shared.select("doc_id", "key").join(near.join(around, "hub").select("doc_id", tile.alias("tile")), "doc_id")
    met = placed.groupBy("key").agg(F.collect_set("tile").alias("tiles"))
    return (
        placed.join(met, "key")
        .select(F.col("doc_id").alias("node"), "tile", F.explode("tiles").alias("other"))
        .distinct()
        .select("node", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Documents link if the Jaccard similarity of their sets of distinct shingles
    of ``words`` words, A-Z in lower case, is at least ``percent`` / 100. A text
    with fewer words has one shingle, the whole; one without words links with
    nothing. Every row is returned; a null ``doc_id`` stays null and counts as
    the smallest id. No similar pair is missed, and copies with equal sets are
    compared once.
    """
    ship_package(docs.sparkSession)
    parts, shards = in_parts(docs, part_bytes)
    classes = SizeClasses(percent)
    grouped = parts.groupBy("part")

    def profile(key: tuple, table: pa.Table) -> pa.Table:
        ids, shingles, bounds = shingle_sets(table, words)
        total = np.zeros((2, len(ids)), np.uint64)
        owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
        np.add.at(total[0], owner, mixed(shingles + np.uint64(3)))
        np.add.at(total[1], owner, mixed(shingles + np.uint64(5)))
        columns = [np.full(len(ids), key[0].as_py(), np.int32), ids, np.diff(bounds), *total.view(np.int64)]
        return pa.table([pa.array(c) for c in columns], names=["part", "doc_id", "n_shingles", "set_a", "set_b"])

    profiles = settled(
        grouped.applyInArrow(profile, "part int, doc_id long, n_shingles long, set_a long, set_b long"), "shingle-sets"
    )
    firsts_by_set = settled(
        profiles.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "part")).alias("first")),
        "distinct-sets",
    )
    # Only the first document of each set takes part; each part learns which of its documents those are.
    firsts = firsts_by_set.groupBy("first.part").agg(
        F.collect_list(F.struct(F.col("first.doc_id").alias("doc_id"), "set_a")).alias("firsts")
    )

    def chosen(table: pa.Table, told: pa.Table):
        """The sets of a part that take part, with their keys."""
        ids, shingles, bounds = shingle_sets(table, words)
        wanted = {(x["doc_id"], x["set_a"]) for row in told.column("firsts").to_pylist() for x in row or ()}
        sums = np.zeros(len(ids), np.uint64)
        np.add.at(sums, np.repeat(np.arange(len(ids)), np.diff(bounds)), mixed(shingles + np.uint64(3)))
        picked = []
        for i, pair in enumerate(zip(ids.tolist(), sums.view(np.int64).tolist())):
            if pair in wanted:
                wanted.remove(pair)
                picked.append(i)
        sets = [shingles[bounds[i] : bounds[i + 1]] for i in picked]
        sizes = np.cumsum([0, *map(len, sets)])
        every = np.concatenate(sets) if sets else shingles[:0]
        return ids[picked], sets, *shared_keys(every, sizes, classes)

    def ask(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        return packed(key[0].as_py(), distinct(chosen(table, told)[2]), shards)

    def candidates(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        ids, sets, keys, lists, spare = chosen(table, told)
        every, place, count = np.unique(keys, return_inverse=True, return_counts=True)
        shared = (flags(every, told.filter(pa.compute.is_valid(told.column("shard"))), shards) | (count > 1))[place]
        keys, owners = without_spare(keys[shared], lists[shared], spare)
        bounds = np.searchsorted(owners, np.arange(len(ids) + 1))
        rows = [
            (int(ids[i]), keys[a:b].view(np.int64), sets[i].tobytes())
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))
            if b > a
        ]
        columns = list(zip(*rows)) or [()] * 3
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "keys", "shingles"])

    asked = grouped.cogroup(firsts.groupBy("part")).applyInArrow(ask, ASKED)
    told = answered(asked, in_other_parts).unionByName(firsts, allowMissingColumns=True)
    found = settled(
        grouped.cogroup(told.groupBy("part")).applyInArrow(candidates, "doc_id long, keys array<long>, shingles binary"),
        "candidate-sets",
    )
    sets = found.select("doc_id", "shingles")
    listed, near = around_leaders(found.select("doc_id", F.explode("keys").alias("key")), sets, percent)
    tasks = meetings(listed, found.count()).join(sets.withColumnRenamed("doc_id", "node"), "node")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("node", "ascending")])
        nodes, tiles = table.column("node").to_numpy(), table.column("tile").to_numpy()
        split = int((tiles == tiles[0]).sum()) if tiles[0] != tiles[-1] else 0
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        label = linked(sets, split, percent)
        moved = label != np.arange(len(label))
        return pa.table({"a": nodes[moved], "b": nodes[label[moved]]})

    links = tasks.groupBy("low", "high").applyInArrow(compare, "a long, b long")
    links = components(links.union(near) if near else links)
    groups = firsts_by_set.select("set_a", "set_b", F.col("first.doc_id").alias("node")).join(links, "node", "left")
    least = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    missing = F.lit(int(np.iinfo(np.int64).min))
    return profiles.join(groups, ["set_a", "set_b"], "left").select(
        F.nullif("doc_id", missing).alias("doc_id"), "n_shingles", F.nullif(least, missing).alias("component_id")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words=3, percent=90)
