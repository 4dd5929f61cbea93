"""Graph jobs over page moves and co-clicked products.

The page jobs aggregate the whole log once into a weighted page-move
graph (one row per observed page pair) and then iterate on that graph.
Its size is bounded by the number of distinct pages of the site, not by
the log, so the iterations cost the same at any log size. Both page
results are sums of a matrix power series, computed in one of two ways:
by doubling (square the matrix each round, so 2^s terms are summed after
s rounds) while the page count is small enough for an N x N matrix
(``DENSE_PAGE_LIMIT``), and by one sparse vector-matrix join per term
beyond it. Every round is saved as a table under the session's checkpoint
folder, which cuts the plan's lineage and survives the loss of executors.

Co-click links are counted per pair of products within a session, a
bounded number of products at a time, so a session that clicks thousands
of products is split over many tasks. Only pre-summed counts cross the
shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.sequences import transition_counts
from clickscope.sources.tables import Tables
from clickscope.sources import work

DAMPING = 0.85
# Largest page count for which the N x N transition matrix is squared.
DENSE_PAGE_LIMIT = 2_000
# Convergence: largest change of a value between steps.
TOLERANCE = 1e-13
MAX_SQUARINGS = 64
MAX_POWER_STEPS = 10_000
CHECK_EVERY = 10


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Product of two sparse matrices given as (i, j, v) rows."""
    return (
        a.alias("a")
        .join(b.alias("b"), F.col("a.j") == F.col("b.i"))
        .groupBy(F.col("a.i").alias("i"), F.col("b.j").alias("j"))
        .agg(F.sum(F.col("a.v") * F.col("b.v")).alias("v"))
    )


def _max_change(old: DataFrame, new: DataFrame, keys: list[str]) -> float:
    d = old.withColumnRenamed("v", "o").join(new.withColumnRenamed("v", "n"), keys, "full").select(
        F.max(F.abs(F.coalesce("n", F.lit(0.0)) - F.coalesce("o", F.lit(0.0)))).alias("d")
    )
    return d.first()["d"] or 0.0


def _vec_times(x: DataFrame, m: DataFrame, left: bool) -> DataFrame:
    """x M (``left``) or M x for a vector (k, v) and a matrix (i, j, v)."""
    if left:
        return x.select(F.col("k").alias("i"), F.col("v").alias("x")).join(m, "i").groupBy(F.col("j").alias("k")).agg(
            F.sum(F.col("x") * F.col("v")).alias("v")
        )
    return x.select(F.col("k").alias("j"), F.col("v").alias("x")).join(m, "j").groupBy(F.col("i").alias("k")).agg(
        F.sum(F.col("x") * F.col("v")).alias("v")
    )


def _plus(x: DataFrame, y: DataFrame) -> DataFrame:
    return x.withColumnRenamed("v", "a").join(y.withColumnRenamed("v", "b"), "k", "full").select(
        "k", (F.coalesce("a", F.lit(0.0)) + F.coalesce("b", F.lit(0.0))).alias("v")
    )


def neumann_series(m: DataFrame, base: DataFrame, left: bool, dense: bool) -> DataFrame:
    """Sum over k >= 0 of base M^k (``left``) or M^k base, for M with spectral radius below 1.

    ``dense``: doubling, x <- x + x M^(2^s) with M squared each round, so
    2^s terms are summed after s rounds. Otherwise one sparse step per
    round, x <- base + x M. Both stop when no entry moves by more than
    ``TOLERANCE`` relative to the largest entry.
    """
    save = work.Rounds(m.sparkSession, "series").save
    x = save(base)
    power = save(m)
    for step in range(MAX_POWER_STEPS):
        if dense:
            new = save(_plus(x, _vec_times(x, power, left)))
        else:
            new = _plus(base, _vec_times(x, power, left))
            if (step + 1) % CHECK_EVERY:
                x = new
                continue
            new = save(new)
        scale = new.agg(F.max(F.abs("v"))).first()[0] or 1.0
        done = _max_change(x, new, ["k"]) <= TOLERANCE * scale
        x = new
        if done:
            return x
        if dense and step >= MAX_SQUARINGS:
            break
        if dense:
            power = save(matmul(power, power))
    raise RuntimeError("the series did not converge")


def _page_moves(actions: DataFrame) -> DataFrame:
    return transition_counts(actions).select(
        F.col("from_page").alias("a"), F.col("to_page").alias("b"), F.col("transitions").cast("double").alias("w")
    )


# ---------------------------------------------------------------- PageRank


def page_rank(moves: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of the weighted graph (a, b, w): page_id, rank.

    Nodes are every page that starts or ends a move; a node without
    out-edges spreads its rank evenly over all nodes. With M = damping x
    the out-weight-normalised edges (zero rows for such nodes), the rank is
    proportional to 1^T (I - M)^-1 = sum of 1^T M^k, because the teleport
    and dangling terms add the same amount to every node; the sum is
    normalised to 1 at the end.
    """
    nodes = work.Rounds(moves.sparkSession, "rank-nodes").save(
        moves.select(F.col("a").alias("k")).union(moves.select(F.col("b").alias("k"))).distinct()
    )
    n = nodes.count()
    out = moves.groupBy("a").agg(F.sum("w").alias("out"))
    m = moves.join(out, "a").select(
        F.col("a").alias("i"), F.col("b").alias("j"), (damping * F.col("w") / F.col("out")).alias("v")
    )
    x = neumann_series(m, nodes.select("k", F.lit(1.0).alias("v")), left=True, dense=n <= DENSE_PAGE_LIMIT)
    total = x.agg(F.sum("v")).first()[0]
    return x.select(F.col("k").alias("page_id"), (F.col("v") / F.lit(total)).alias("rank"))


def page_rank_on_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages over the graph of page moves inside sessions, reloads included."""
    return page_rank(_page_moves(Tables(spark, data_dir).user_visit_action))


# ---------------------------------------------------------------- reach probability


def reach_probability(moves: DataFrame, views: DataFrame, target: int) -> DataFrame:
    """Probability of eventually reaching ``target`` from each viewed page.

    The next page after ``a`` is ``b`` with probability moves(a, b) /
    views(a), and the visit ends with the rest. The smallest non-negative
    solution of reach = P reach with reach(target) = 1 is the series
    sum of P'^k b, where b(a) = P(a, target) and P' is P without the
    target's row and column.
    """
    p = moves.join(views.select(F.col("page_id").alias("a"), "views"), "a").select(
        F.col("a").alias("i"), F.col("b").alias("j"), (F.col("w") / F.col("views")).alias("v")
    )
    p = p.where(F.col("i") != target)
    into = p.where(F.col("j") == target).select(F.col("i").alias("k"), "v")
    rest = p.where(F.col("j") != target)
    n = views.count()
    y = neumann_series(rest, into, left=False, dense=n <= DENSE_PAGE_LIMIT)
    return views.select("page_id").join(y.withColumnRenamed("k", "page_id"), "page_id", "left").select(
        "page_id",
        F.when(F.col("page_id") == target, F.lit(1.0)).otherwise(F.coalesce("v", F.lit(0.0))).alias("reach_prob"),
    )


def funnel_reach_probability(spark: SparkSession, data_dir: str, target: int = 7) -> DataFrame:
    """For each viewed page, the probability that a visitor there eventually reaches ``target``."""
    actions = Tables(spark, data_dir).user_visit_action
    views = actions.groupBy("page_id").agg(F.count("*").cast("double").alias("views"))
    return reach_probability(_page_moves(actions), views, target)


# ---------------------------------------------------------------- co-clicked products

MIN_SHARED_SESSIONS = 5
# Products of a session that are paired at a time.
CHUNK_PRODUCTS = 32
# Rows that one task pairs.
BLOCK_ROWS = 200_000

_PAIR_SCHEMA = "p long, q long, n long"


def _count_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Sessions per product pair p < q, over the (session, low, high) cells of one block."""
    cells = ["session_id", "low", "high"]
    rows = rows[[*cells, "chunk", "product_id"]]
    pairs = rows.merge(rows, on=cells, suffixes=("_p", "_q"))
    across = (pairs["low"] == pairs["high"]) | (pairs["chunk_p"] != pairs["chunk_q"])
    pairs = pairs[across & (pairs["product_id_p"] < pairs["product_id_q"])]
    counted = pairs.groupby(["product_id_p", "product_id_q"], sort=False).size().reset_index(name="n")
    return counted.set_axis(["p", "q", "n"], axis=1).astype("int64")


def co_click_counts(clicks: DataFrame) -> DataFrame:
    """Sessions clicking both products, per product pair p < q: p, q, n.

    ``clicks`` holds (session_id, product_id). The products of a session
    are dealt into chunks of about ``CHUNK_PRODUCTS``, and every two chunks
    (and each chunk by itself) are a cell whose pairs are counted together.
    A short session is one cell; one that clicks thousands of products is
    many, spread over many tasks. Cells are dealt into blocks of about
    ``BLOCK_ROWS`` rows that sum equal pairs before anything is shuffled.
    """
    distinct = clicks.select("session_id", "product_id").distinct()
    sizes = distinct.groupBy("session_id").agg(F.ceil(F.count("*") / CHUNK_PRODUCTS).alias("chunks"))
    chunk = F.pmod(F.xxhash64("product_id"), F.col("chunks"))
    dealt = distinct.join(sizes, "session_id").withColumn("chunk", chunk)
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
    cells = work.Rounds(clicks.sparkSession, "co-clicks").save(
        paired.select(
            "session_id", "product_id", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")
        )
    )
    blocks = max(1, -(-cells.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("session_id", "low", "high"), F.lit(blocks)).alias("block")
    counted = cells.select("*", block).groupBy("block").applyInPandas(_count_pairs, _PAIR_SCHEMA)
    return counted.groupBy("p", "q").agg(F.sum("n").alias("n"))


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, for the undirected edges (p, q): node, component.

    Alternates the large-star and small-star steps of Kiveris et al.
    (2014): every node links its larger neighbours, then its smaller
    neighbours, to the smallest id it sees. Each step is one aggregation
    and one join per edge, never pairs of neighbours, and the graph becomes
    one star per component, rooted at its smallest id, within O(log^2 n)
    rounds. Each round is saved as a table (:class:`Rounds`).
    """
    rounds = work.Rounds(edges.sparkSession, "components")
    e = rounds.save(_symmetric(edges.select(F.col("p").alias("u"), F.col("q").alias("v")).where(F.col("u") != F.col("v"))))
    nodes = e.select(F.col("u").alias("node")).distinct()
    while True:
        # Large star: each node's larger neighbours attach to the smallest id in its neighbourhood.
        m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = rounds.save(_symmetric(large.where(F.col("u") != F.col("v"))))
        # Small star: each node and its smaller neighbours attach to the smallest of them.
        down = large.where(F.col("v") < F.col("u"))
        ms = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(ms, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            ms.select("u", F.col("m").alias("v"))
        )
        small = rounds.save(_symmetric(small.where(F.col("u") != F.col("v"))))
        changed = small.exceptAll(e).limit(1).count() + e.exceptAll(small).limit(1).count()
        e = small
        if changed == 0:
            break
    roots = e.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("node")).alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def co_click_product_components(spark: SparkSession, data_dir: str, min_sessions: int = MIN_SHARED_SESSIONS) -> DataFrame:
    """Clusters of products linked by being clicked in at least ``min_sessions`` common sessions."""
    actions = Tables(spark, data_dir).user_visit_action
    clicks = actions.where(F.col("click_product_id") > -1).select(
        "session_id", F.col("click_product_id").alias("product_id")
    )
    # A product of fewer sessions can't share that many with another.
    clicks = clicks.distinct()
    frequent = clicks.groupBy("product_id").agg(F.count("*").alias("sessions")).where(F.col("sessions") >= min_sessions)
    links = co_click_counts(clicks.join(frequent, "product_id", "left_semi")).where(F.col("n") >= min_sessions)
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count("*").alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"), "component_size"
    )
