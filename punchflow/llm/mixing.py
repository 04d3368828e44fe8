"""Mixing overlapping sources to target sizes.

Documents are aggregated by the set of sources they belong to.  Each set offers its
words up to ``MOST_COPIES`` times, and every further copy costs more than the one
before.  A min-cost flow routes this capacity to the sources' targets, so that
repetition is used only where fresh text runs out.  Each set then takes whole
copies of all its documents, and one more of a seeded part of them.

The flow sees one number for each set of sources.  The part is cut in the order of a
hash of the document: a histogram of hashes finds the bucket where the target is
reached, and only that bucket's documents are looked at one by one.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchflow.llm.columns import counted_for_join

MOST_COPIES = 3
BUCKET_BITS = 12
#: Words below which a flow counts as nothing.
TINY = 1e-6
PLAN = "members array<string>, copies long, rest double"

Source = str | None
Members = tuple[Source, ...]


def shared_targets(sizes: Mapping[Source, int], weights: tuple[int, ...] = (5, 2, 1), most: int = MOST_COPIES) -> dict[Source, float]:
    """Each source's share of all words, by weight and at most ``most`` times its size.

    The weights repeat over the sources in order of their names, null last.  What a
    source cannot take is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[place % len(weights)] for place, name in enumerate(order)}
    left, open_sources = float(sum(sizes.values())), list(order)
    targets: dict[Source, float] = {}
    while open_sources:
        unit = left / sum(weight[name] for name in open_sources)
        full = [name for name in open_sources if unit * weight[name] > most * sizes[name]]
        targets |= {name: float(most * sizes[name]) if full else unit * weight[name] for name in full or open_sources}
        left -= sum(targets[name] for name in full)
        open_sources = [name for name in open_sources if name not in targets]
    return targets


def _way_to_need(start: Members, flow: Mapping, sharing: Mapping, missing: Mapping) -> tuple[Source, Source, list] | None:
    """The shortest way for words of ``start`` to reach a source that misses some.

    Returns the source that takes the words, the one that gains in the end, and the
    hand-overs between: a set that gives to one source now gives to another instead.
    """
    came: dict = dict.fromkeys(start)
    queue = deque(start)
    while queue:
        name = goal = queue.popleft()
        if missing.get(name, 0) > TINY:
            moves = []
            while came[name]:
                members, before = came[name]
                moves.append((members, before, name))
                name = before
            return name, goal, moves
        for members in sharing[name]:
            if flow[members][name] > TINY:
                for further in members:
                    if further not in came:
                        came[further] = members, name
                        queue.append(further)
    return None


def route_capacity(capacity: Mapping[Members, int], targets: Mapping[Source, float], most: int = MOST_COPIES) -> dict[Members, float]:
    """The words that each set of sources gives to meet the targets at the least cost of repetition.

    A word's n-th copy costs n, whatever its set.  So the cheapest flow fills the sets'
    first copies along shortest ways, then the second ones, and so on.
    """
    flow = {members: dict.fromkeys(members, 0.0) for members in capacity}
    sharing = defaultdict(list)
    for members in capacity:
        for name in members:
            sharing[name].append(members)
    missing = dict(targets)
    for _ in range(most):
        for start, size in capacity.items():
            spare = float(size)
            while spare > TINY and (way := _way_to_need(start, flow, sharing, missing)):
                first, goal, moves = way
                words = min(spare, missing[goal], *(flow[members][before] for members, before, _ in moves))
                flow[start][first] += words
                for members, before, after in moves:
                    flow[members][before] -= words
                    flow[members][after] += words
                spare -= words
                missing[goal] -= words
    return {members: sum(given.values()) for members, given in flow.items()}


def seeded_order(key: Column, seed: int = 17) -> Column:
    """A document's place in the seeded order, as a signed 64-bit number."""
    return F.xxhash64(key, F.lit(seed))


def _bucket(order: Column) -> Column:
    return F.shiftright(order, 64 - BUCKET_BITS)


def plan_mix(sized: DataFrame, targets: Mapping[Source, float]) -> DataFrame:
    """``members, whole, cut, last``: what each set of sources takes of its documents.

    ``sized`` has for every document its ``members`` (the sorted array of its sources),
    ``size`` and ``order``.  All are taken ``whole`` times, and once more those in a
    bucket before ``cut`` or up to ``last`` in the seeded order.
    """
    totals = sized.groupBy("members", _bucket(F.col("order")).alias("bucket")).agg(F.sum("size").alias("size")).checkpoint()
    # One row for each set of sources, not for each document.
    capacity = {tuple(row["members"]): row["size"]
                for row in totals.groupBy("members").agg(F.sum("size").alias("size")).orderBy("members").collect()}
    plan = []
    for members, words in route_capacity(capacity, targets).items():
        copies = min(int(words // capacity[members]), MOST_COPIES) if capacity[members] else 0
        plan.append((list(members), copies, words - copies * capacity[members]))
    plans = sized.sparkSession.createDataFrame(plan, PLAN)

    earlier = Window.partitionBy("members").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    reached = totals.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(plans, "members")
    cuts = reached.where("before <= rest and rest < before + size").select("members", F.col("bucket").alias("cut"),
                                                                         F.expr("rest - before").alias("open"))
    inside = sized.join(cuts, "members").where(_bucket(F.col("order")) == F.col("cut"))
    upto = Window.partitionBy("members").orderBy("order")
    last = inside.withColumn("upto", F.sum("size").over(upto)).where("upto - size / 2 <= open").groupBy("members").agg(
        F.max("order").alias("last"))
    return counted_for_join(plans.join(cuts, "members", "left").join(last, "members", "left").select(
        "members", F.col("copies").alias("whole"), "cut", "last"))


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents, which have ``members`` and ``order``, with ``copies``: how often the mix takes each."""
    more = (_bucket(F.col("order")) < F.col("cut")) | (F.col("order") <= F.coalesce("last", F.lit(-(1 << 63))))
    return documents.join(plan, "members").withColumn(
        "copies", F.least(F.col("whole") + F.coalesce(more, F.lit(False)).cast("long"), F.lit(MOST_COPIES))).drop("whole", "cut", "last")


def sources_mixed(documents: DataFrame, size: Column, source: str = "source") -> tuple[DataFrame, DataFrame, dict, dict]:
    """Plans the mix of documents that each have one source.

    Returns their ``doc_id, source, members, size, order``, the plan, and each
    source's size and target.  A null source is a source, and so are empty texts'
    sources.  Rows that share a doc_id are taken alike, and each run takes the same.
    """
    sized = documents.select("doc_id", F.col(source).alias("source"), F.array(F.col(source).cast("string")).alias("members"),
                             size.cast("long").alias("size"), seeded_order(F.col("doc_id")).alias("order")).checkpoint()
    sizes = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = shared_targets(sizes)
    return sized, plan_mix(sized, targets), sizes, targets


def mixed(documents: DataFrame, size: Column, source: str = "source") -> DataFrame:
    """The documents as often as the mix takes them, columns unchanged; those without words may come up to three times."""
    _, plan, _, _ = sources_mixed(documents, size, source)
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"),
                            F.array(F.col(source).cast("string")).alias("members"), seeded_order(F.col("doc_id")).alias("order"))
    taken = with_copies(rows, plan).where("copies > 0")
    return taken.select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy")).select("row.*")
