"""The largest one-to-one pairing of rows that may each have several partners.

Most rows have one candidate, and are paired at once. Where candidates
compete, the pairing grows along augmenting paths: a row without a partner
takes one from another row, which finds a new one, until no path is left. Each
step is a join over all competing rows, so no group of them has to fit into
one task. In a phase, every free row grows a tree of its own; trees do not
overlap, so all that reach a free partner are augmented together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopile.session import checkpoint_root


def _total(df: DataFrame, amount) -> int:
    return df.agg(F.sum(amount)).first()[0] or 0


def _free(links: DataFrame, side: str) -> DataFrame:
    """Rows of one side that still occur more often than they are paired."""
    room = F.first(f"n_{side}") - F.sum("paired")
    return links.groupBy(side).agg(room.alias("room")).where("room > 0")


def _paths(links: DataFrame) -> DataFrame | None:
    """Steps of one shortest augmenting path for each tree that finds a free partner.

    A step goes from ``a`` to ``b`` (``sign`` 1) or gives up a pair (-1);
    ``room`` is how often it can be taken. None if no path is left.
    """
    free_b = _free(links, "b").select("b", "room")
    front = _free(links, "a").select("a", F.col("a").alias("root"), F.lit(None).cast(links.schema["b"].dataType).alias("via"), "room")
    front = front.checkpoint()
    levels, seen_a, seen_b = [], front.select("a"), links.select("b").limit(0)
    while not front.isEmpty():
        ahead = links.join(front.select("a", "root"), "a").join(seen_b, "b", "left_anti")
        reached = ahead.groupBy("b").agg(F.min(F.struct("root", "a")).alias("from")).select("b", "from.root", "from.a").checkpoint()
        levels.append((front, reached))
        ends = reached.join(free_b, "b").groupBy("root").agg(F.min(F.struct("b", "a", "room")).alias("end")).checkpoint()
        if not ends.isEmpty():
            break
        seen_b = seen_b.union(reached.select("b"))
        behind = links.where("paired > 0").join(reached.select("b", "root"), "b").join(seen_a, "a", "left_anti")
        front = behind.groupBy("a").agg(F.min(F.struct("root", "b", "paired")).alias("from")).select(
            "a", "from.root", F.col("from.b").alias("via"), F.col("from.paired").alias("room")).checkpoint()
        seen_a = seen_a.union(front.select("a"))
    else:
        return None
    at = ends.select("root", "end.*")
    steps = at.select("root", "a", "b", F.lit(1).alias("sign"), "room")
    for depth in range(len(levels) - 1, -1, -1):
        front, _ = levels[depth]
        back = at.select("root", "a").join(front.select("a", "via", "room"), "a")
        steps = steps.union(back.select("root", "a", F.col("via").alias("b"), F.lit(-1), "room"))
        if depth:
            at = back.select("root", F.col("via").alias("b")).join(levels[depth - 1][1].select("b", "a"), "b")
            steps = steps.union(at.select("root", "a", "b", F.lit(1), F.lit(None)))
    return steps.checkpoint()


def largest_pairing(links: DataFrame) -> int:
    """How many pairs a largest pairing has.

    ``links`` holds one row for each pair of distinct rows that may be
    partners: their keys ``a`` and ``b`` and how often each row occurs,
    ``n_a`` and ``n_b``. A row pairs at most as often as it occurs. Keys must
    not be null.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b", "n_a", "n_b", F.lit(0).cast("long").alias("paired")).checkpoint()
    crowded = [links.groupBy(side).count().where("count > 1").select(side, F.lit(True).alias(f"crowded_{side}")) for side in "ab"]
    marked = links.join(crowded[0], "a", "left").join(crowded[1], "b", "left")
    competing = F.coalesce("crowded_a", "crowded_b", F.lit(False))
    total = _total(marked.where(~competing), F.least("n_a", "n_b"))
    links = marked.where(competing).select(links.columns).checkpoint()
    while (steps := _paths(links)) is not None:
        amounts = steps.groupBy("root").agg(F.min("room").alias("amount"))
        changes = steps.where("b is not null").join(amounts, "root").groupBy("a", "b").agg(
            F.sum(F.col("sign") * F.col("amount")).alias("change"))
        links = links.join(changes, ["a", "b"], "left").select(
            "a", "b", "n_a", "n_b", (F.col("paired") + F.coalesce("change", F.lit(0))).alias("paired")).checkpoint()
    return total + _total(links, "paired")
