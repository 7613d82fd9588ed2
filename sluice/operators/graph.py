"""Graphs held as edge tables: following single-valued links to their end, and connected components."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import work_root


def _jump(state: DataFrame, max_len: int) -> DataFrame:
    """Pointer doubling over (v, p, d, term).

    Open rows (``term`` null) hold p = the node d links after v; each round joins them with the
    row of p, which doubles d. A row is done once the row it lands on is done (terminal reached,
    its distance added). Rounds stop when nothing is open or every open row has d > ``max_len``,
    which means its path has entered a cycle.
    """
    while True:
        open_rows = state.filter(F.col("term").isNull())
        top = open_rows.agg(F.max("d")).first()[0]
        if top is None or top > max_len:
            return state
        nxt = state.select(F.col("v").alias("p"), F.col("p").alias("p2"), F.col("d").alias("d2"), F.col("term").alias("t2"))
        moved = open_rows.join(nxt, "p").select(
            "v", F.col("p2").alias("p"), (F.col("d") + F.col("d2")).alias("d"), F.col("t2").alias("term"))
        state = state.filter(F.col("term").isNotNull()).unionByName(moved).checkpoint(eager=True)


def resolve_links(nodes: DataFrame, id_col: str, link_col: str) -> DataFrame:
    """Follow ``link_col`` from every node while the next id exists among the nodes.

    Returns (id, resolved_id, hops, outcome): ``none`` (no link), ``resolved`` (ended at a node
    without a link), ``broken`` (link to a missing id; resolved_id is the last existing id) or
    ``cycle`` (an id repeats; resolved_id is the start id, hops the links followed up to and
    including the one that reaches a repeated id, i.e. tail length plus cycle length).

    Pointer doubling: rounds grow with the logarithm of the longest chain, and every round is one
    equi-join of the open rows with the node table, checkpointed so lineage stays flat. Paths that
    never end are on or into a cycle; their cycle nodes get a cycle label (least id, by doubling
    the minimum) and cycle length, and tail lengths come from a second doubling towards the cycle.
    """
    spark = nodes.sparkSession
    work_root(spark)  # checkpoints go to the session's shared checkpoint folder
    edges = nodes.select(F.col(id_col).alias("v"), F.col(link_col).alias("s")).filter(F.col("v").isNotNull())
    ids = edges.select(F.col("v").alias("s")).distinct().withColumn("s_exists", F.lit(True))
    # Most nodes have no link; they stay out of the join, where they would all meet in one task.
    linked = edges.filter(F.col("s").isNotNull()).join(ids, "s", "left").select(
        "v", "s", F.coalesce("s_exists", F.lit(False)).alias("s_exists"))
    edges = linked.unionByName(edges.filter(F.col("s").isNull()).withColumn("s_exists", F.lit(False)))
    edges = edges.checkpoint(eager=True)
    max_len = max(edges.count(), 1)

    linked = F.col("s").isNotNull() & F.col("s_exists")
    start = edges.select(
        "v",
        F.when(linked, F.col("s")).otherwise(F.col("v")).alias("p"),
        F.when(linked, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("d"),
        F.when(F.col("s").isNull(), F.lit("end")).when(~F.col("s_exists"), F.lit("broken")).alias("term"),
    )
    state = _jump(start, max_len)
    ended = state.filter(F.col("term").isNotNull()).select(
        F.col("v").alias(id_col), F.col("p").alias("resolved_id"), F.col("d").cast("int").alias("hops"),
        F.when(F.col("term") == "broken", F.lit("broken"))
        .when(F.col("d") == 0, F.lit("none")).otherwise(F.lit("resolved")).alias("outcome"),
    )
    looping = state.filter(F.col("term").isNull()).select("v", F.col("p").alias("c")).checkpoint(eager=True)
    if looping.isEmpty():
        return ended

    # Nodes on a cycle: every looping path has landed on one after more than n links.
    cycle = looping.select(F.col("c").alias("v")).distinct().join(edges.select("v", "s"), "v").checkpoint(eager=True)
    label = cycle.select("v", F.col("s").alias("q"), F.col("v").alias("m"))
    for _ in range(max(1, math.ceil(math.log2(max(cycle.count(), 2))) + 1)):
        step = label.select(F.col("v").alias("q"), F.col("q").alias("q2"), F.col("m").alias("m2"))
        label = label.join(step, "q").select("v", F.col("q2").alias("q"), F.least("m", "m2").alias("m"))
        label = label.checkpoint(eager=True)
    lengths = label.groupBy("m").agg(F.count(F.lit(1)).alias("cycle_len"))
    on_cycle = label.join(lengths, "m").select("v", "cycle_len").checkpoint(eager=True)

    # Tail length: links from a looping node to the first node of its cycle.
    tails = looping.select("v").join(on_cycle, "v", "left_anti").join(edges.select("v", "s"), "v")
    reached = on_cycle.select("v", F.col("v").alias("p"), F.lit(0).cast("bigint").alias("d"), F.lit("cycle").alias("term"))
    tail_start = tails.select("v", F.col("s").alias("p"), F.lit(1).cast("bigint").alias("d"),
                              F.lit(None).cast("string").alias("term"))
    tail_state = _jump(reached.unionByName(tail_start), max_len)
    tail = tail_state.join(reached.select("v"), "v", "left_anti").select("v", F.col("p").alias("entry"), F.col("d").alias("mu"))
    tail = tail.join(on_cycle.withColumnRenamed("v", "entry"), "entry").select(
        "v", (F.col("mu") + F.col("cycle_len")).alias("h"))
    cycled = on_cycle.select("v", F.col("cycle_len").alias("h")).unionByName(tail).select(
        F.col("v").alias(id_col), F.col("v").alias("resolved_id"), F.col("h").cast("int").alias("hops"),
        F.lit("cycle").alias("outcome"),
    )
    return ended.unionByName(cycled)


def _component_state(edges: DataFrame) -> tuple[DataFrame, tuple]:
    kept = edges.filter("a != b").distinct().checkpoint(eager=True)
    return kept, tuple(kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach: (id, component).

    Nodes are of any type that Spark can order, structs included. Each round hangs every node's
    larger neighbours, then its smaller ones, onto the smallest node around it, until only stars are
    left; the rounds grow with the logarithm of the longest chain. A node's minimum is a partial
    aggregate that is joined back, so no neighbourhood is ever gathered in one place. Nodes without
    an edge to another node don't appear. Rows with a null end are ignored.
    """
    work_root(edges.sparkSession)
    edges, before = _component_state(edges.select("a", "b").dropna())
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.when(F.col("m") < F.col("a"), F.col("m")).otherwise(F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges, after = _component_state(small)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
