"""Balanced shards that keep linked documents together, by label propagation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopile.llm.work import Workspace, lay_out

SHARDS = 16
LAST_GROUPS = 1000


def _cycle(wishes: np.ndarray) -> list[int]:
    """Shards along which wishes lead from the first back to it; empty if they never do."""
    for start in range(len(wishes)):
        before, queue = {start: None}, [start]
        for at in queue:
            for target in np.flatnonzero(wishes[at]).tolist():
                if target == start:
                    way = [start]
                    while at is not None:
                        way.append(at)
                        at = before[at]
                    return way[::-1]
                if target not in before:
                    before[target] = at
                    queue.append(target)
    return []


def _quotas(wishes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many documents may move between each two shards.

    Moves along a cycle of shards balance each other. What is left of the
    wishes leads nowhere in a circle and is granted while a target has room;
    each such move makes room where it came from.
    """
    granted = np.minimum(wishes, wishes.T)
    left, room = wishes - granted, room.copy()
    while way := _cycle(left):
        steps = (way[:-1], way[1:])
        n = left[steps].min()
        left[steps] -= n
        granted[steps] += n
    moved = True
    while moved:
        moved = False
        for source, target in np.argwhere(left > 0):
            n = min(left[source, target], room[target])
            if n > 0:
                left[source, target] -= n
                granted[source, target] += n
                room[target] -= n
                room[source] += n
                moved = True
    return granted


def _loads(cells: DataFrame, shards: int) -> np.ndarray:
    loads = np.zeros(shards, np.int64)
    for shard, n in cells.groupBy("shard").agg(F.sum("n")).collect():
        loads[shard] = n
    return loads


def _wishes(cells: DataFrame, room: np.ndarray, only_free: bool) -> DataFrame:
    """The cells whose rows want to move, each with its ``target``.

    With ``only_free``, only shards with room attract rows. A split group then
    goes as a whole to its largest part there or, if that shard lacks the
    places, to the one with most room; only a group that fits nowhere moves
    in parts, from the smaller to the largest.
    """
    shard, place = F.col("shard"), F.struct("n", (-F.col("shard")).alias("low"))
    places = F.array(*(F.lit(int(n)) for n in room))
    free = F.get(places, shard) > 0 if only_free else F.lit(True)
    best = cells.groupBy("group").agg(F.sum("n").alias("members"), F.max(F.when(free, place)).alias("best")).withColumn(
        "target", -F.col("best.low"))
    whole = F.lit(False)
    if only_free:
        fits = F.coalesce(F.col("members") - F.col("best.n") <= F.get(places, "target"), F.lit(False))
        elsewhere = ~fits & (F.col("members") <= int(room.max()))
        best = best.select("group", "members", "best", (fits | elsewhere).alias("whole"),
                           F.when(elsewhere, int(room.argmax())).otherwise(F.col("target")).alias("target"))
        whole = F.col("whole")
    split = (F.col("n") < F.col("members")) & (shard != F.col("target"))
    return cells.join(best, "group").where(split & (whole | (place < F.col("best")))).select(*cells.columns, "target")


def _best_fit(groups: list[tuple[int, int]], room: np.ndarray) -> list[tuple[int, int, int]]:
    """Shares (group, shard, rows) of (members, group) in ``room``: whole where one fits, else in few parts."""
    room, shares, misfits = room.copy(), [], []
    for members, group in sorted(groups, reverse=True):
        fits = np.flatnonzero(room >= members)
        if not len(fits):
            misfits.append((members, group))
            continue
        shard = int(fits[room[fits].argmin()])
        room[shard] -= members
        shares.append((group, shard, members))
    for members, group in misfits:
        while members:
            shard = int(room.argmax())
            n = min(members, int(room[shard]))
            room[shard] -= n
            members -= n
            shares.append((group, shard, n))
    return shares


def _settle(work: Workspace, cells: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Find places for the groups that are still split although a shard could hold them.

    In order of size they line up along the free places of all shards. Those
    that reach over the end of a shard, fewer than there are shards, and the
    ``LAST_GROUPS`` smallest are then fitted one by one.
    """
    split = work.store(cells.groupBy("group").agg(F.sum("n").alias("members"), F.count("*").alias("parts"))
                       .where((F.col("parts") > 1) & (F.col("members") <= int(capacity.min()))).select("group", "members"))
    count = split.count()
    if not count:
        return cells
    whole = cells.join(split, "group", "left_anti")
    room = capacity - _loads(whole, len(capacity))
    ends = np.cumsum(room)
    line = lay_out(work, split, F.desc("members"), F.col("group"), sums=("members",))
    shard = sum(((F.col("members_before") >= int(end)).cast("int") for end in ends[:-1]), F.lit(0))
    end = F.get(F.array(*(F.lit(int(end)) for end in ends)), F.col("shard"))
    placed = line.withColumn("shard", shard).withColumn(
        "fits", (F.col("members_before") + F.col("members") <= end) & (F.col("position") < count - LAST_GROUPS))
    lined_up = placed.where("fits").select("group", "shard", F.col("members").alias("n"))
    last = [(r.members, r.group) for r in placed.where("not fits").select("members", "group").collect()]
    shares = _best_fit(last, room - _loads(lined_up, len(capacity)))
    fitted = work.spark.createDataFrame(shares, "group long, shard int, n long")
    return work.store(whole.select("group", "shard", "n").unionByName(lined_up).unionByName(fitted))


def balanced_shards(docs: DataFrame, link: str, shards: int = SHARDS) -> DataFrame:
    """Deal the rows of ``docs`` into shards whose sizes differ by one row at most.

    ``docs`` needs ``doc_id`` and the column ``link``: rows with the same
    value are linked. Adds ``shard`` and ``slot``, the row's gapless number in
    its shard, in place of columns with these names. Rows start dealt out evenly by a hash of their id. In each
    round the rows of a group want to join the shard that holds most of the
    group, and move as far as quotas allow, until no move is left or a group
    of all rows would have gathered. Every
    other round only shards with room attract rows, so a group larger than a
    shard gathers in few shards, and smaller ones leave full shards for free
    places. Groups that are split in the end although a shard could hold them
    get new places. Rows that are linked with none then fill the rest.

    Linked rows in the same shard are alike, so rounds work on their numbers:
    at most one count for each group and shard. Rows without a link value are
    linked with none. Null and repeated ids are allowed; an empty table stays
    empty.
    """
    work = Workspace(docs.sparkSession, "balanced_shards")
    kept = [name for name in docs.columns if name not in ("shard", "slot")]
    packed = docs.select("doc_id", F.col(link).alias("_link"), F.struct(*kept).alias("_row"))
    shuffled = lay_out(work, packed, F.xxhash64("doc_id"), F.col("doc_id"))
    started = shuffled.withColumn("_first", (F.col("position") % shards).cast("int")).drop("position")
    rows = lay_out(work, started, F.col("_link"), F.xxhash64("doc_id"), F.col("doc_id"))
    total = rows.count()
    capacity = np.array([total // shards + (s < total % shards) for s in range(shards)])
    groups = rows.where("_link is not null").groupBy("_link").agg(
        F.count("*").alias("_members"), F.min("position").alias("_start")).where("_members > 1")
    groups = work.store(groups)
    # The first position of a group is its number.
    cells = work.store(rows.join(groups, "_link").groupBy(F.col("_start").alias("group"), F.col("_first").alias("shard"))
                       .agg(F.count("*").alias("n")))
    idle = False
    # A group of all rows fills one shard in every other round.
    for turn in range(2 * shards + 2):
        room = capacity - _loads(cells, shards)
        wanted = _wishes(cells, room, turn % 2 == 1)
        moves = lay_out(work, wanted, F.col("shard"), F.col("target"), F.col("group"), sums=("n",))
        pairs = moves.groupBy("shard", "target").agg(F.sum("n").alias("wish"), F.min("n_before").alias("_start"))
        wishes = np.zeros((shards, shards), np.int64)
        starts = {}
        for source, target, wish, start in pairs.collect():
            wishes[source, target], starts[source, target] = wish, start
        quotas = _quotas(wishes, room)
        if not quotas.any():
            if idle:
                break
            idle = True
            continue
        idle = False
        limits = docs.sparkSession.createDataFrame(
            [(s, t, start + int(quotas[s, t])) for (s, t), start in starts.items()], "shard int, target int, until long")
        moved = moves.join(F.broadcast(limits), ["shard", "target"]).select(
            "group", "shard", "target", F.greatest(F.lit(0), F.least("n", F.col("until") - F.col("n_before"))).alias("n"))
        after = (cells.unionByName(moved.select("group", "shard", (-F.col("n")).alias("n")))
                 .unionByName(moved.select("group", F.col("target").alias("shard"), "n")))
        cells = work.store(after.groupBy("group", "shard").agg(F.sum("n").alias("n")).where("n > 0"))
    cells = _settle(work, cells, capacity)
    return _place(work, rows, groups, cells, capacity - _loads(cells, shards)).select("_row.*", "shard", "slot")


def _place(work: Workspace, rows: DataFrame, groups: DataFrame, cells: DataFrame, free: np.ndarray) -> DataFrame:
    """Give each row a shard as its group's counts or the free places say."""
    shares = cells.groupBy(F.col("group").alias("_start")).agg(
        F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("_shares"))
    placed = groups.join(shares, "_start")
    # Walk through the shares until they cover the row's number in its group.
    walk = F.aggregate("_shares", F.struct((F.col("position") - F.col("_start")).alias("left"), F.lit(-1).alias("shard")),
                       lambda s, x: F.struct((s["left"] - x["n"]).alias("left"), F.when(
                           s["left"] < 0, s["shard"]).otherwise(x["shard"]).alias("shard")))["shard"]
    dealt = work.store(rows.join(placed, "_link", "left").withColumn(
        "shard", F.when(F.col("_start").isNotNull(), walk)).drop("_members", "_start", "_shares"))
    single = lay_out(work, dealt.where("shard is null").drop("position"), F.xxhash64("doc_id"), F.col("doc_id"))
    ends = np.cumsum(free)
    shard = F.lit(0)
    for end in ends[:-1]:
        shard = shard + (F.col("position") >= int(end)).cast("int")
    whole = dealt.where("shard is not null").drop("position").unionByName(single.withColumn("shard", shard).drop("position"))
    laid = lay_out(work, whole, F.col("shard"), F.xxhash64("doc_id"), F.col("doc_id"))
    starts = laid.groupBy("shard").agg(F.min("position").alias("_start"))
    return laid.join(F.broadcast(starts), "shard").withColumn("slot", F.col("position") - F.col("_start"))
