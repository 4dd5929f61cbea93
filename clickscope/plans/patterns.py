"""What goes together: categories ordered in one basket, and the page paths that many sessions follow.

Both look for patterns of any size with Spark's own miners (prefix trees
for sets, prefix projection for sequences), which grow frequent patterns
only.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import action_kind, split_ids
from clickscope.sources import work
from clickscope.sources.tables import Tables

BASKET_SUPPORT = "0.002"
PATH_SUPPORT = "0.02"
ANY_LENGTH = 2**31 - 1
# The miner looks into what follows a path in one task, and deals paths over as many tasks as its input has.
LEAST_MINING_TASKS = 64
SESSIONS_PER_MINING_TASK = 20_000


def exact_support(support: str, rows: int) -> float:
    """The share to ask a miner for, so that its rounding neither adds nor loses a pattern at the limit.

    ``support`` is a decimal text such as '0.002'. A pattern must then occur
    in at least ``support`` times ``rows`` rows, compared exactly.
    """
    least = max(1, -(-Fraction(support) * rows // 1))
    return min(1.0, float(Fraction(2 * least - 1, 2 * max(rows, 1))))


def basket_rules(baskets: DataFrame, support: str = BASKET_SUPPORT) -> DataFrame:
    """Every rule A => c of ``baskets`` (items, each item once) whose A and c stand together in enough baskets.

    Returns antecedent (A's items in order, joined by ','), consequent,
    baskets, support, confidence and lift.
    """
    rounds = work.Rounds(baskets.sparkSession, "baskets")
    saved = rounds.save(baskets.select("items"))
    n = saved.count()
    model = FPGrowth(itemsCol="items", minSupport=exact_support(support, n)).fit(saved)
    sets = rounds.save(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"))
    whole = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    whole = whole.withColumn("rest", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("rest"), F.col("freq").alias("given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    return whole.join(given, "rest").join(single, "consequent").select(
        F.array_join("rest", ",").alias("antecedent"),
        "consequent",
        F.col("freq").alias("baskets"),
        (F.col("freq") / n).alias("support"),
        (F.col("freq") / F.col("given")).alias("confidence"),
        (F.col("freq") / F.col("given") / (F.col("alone") / n)).alias("lift"),
    )


def order_basket_rules(spark: SparkSession, data_dir: str, support: str = BASKET_SUPPORT) -> DataFrame:
    """Which categories are ordered together more often than chance, over all orders that name any."""
    orders = Tables(spark, data_dir).user_visit_action.where(action_kind() == "order")
    items = F.array_distinct(split_ids("order_category_ids"))
    return basket_rules(orders.select(items.alias("items")).where(F.size("items") > 0), support)


def frequent_paths(sessions: DataFrame, support: str = PATH_SUPPORT) -> DataFrame:
    """Every path of two or more pages that enough of ``sessions`` (pages, in order) follow, other pages allowed in between.

    Returns path (pages joined by '->'), pages (their number), sessions, share.
    """
    sequences = F.transform("pages", lambda p: F.array(p)).alias("sequence")
    saved = work.Rounds(sessions.sparkSession, "paths").save(sessions.select(sequences))
    n = saved.count()
    miner = PrefixSpan(minSupport=exact_support(support, n), maxPatternLength=ANY_LENGTH)
    dealt = saved.repartition(max(LEAST_MINING_TASKS, n // SESSIONS_PER_MINING_TASK))
    found = miner.findFrequentSequentialPatterns(dealt).where(F.size("sequence") > 1)
    return found.select(
        F.array_join(F.transform("sequence", lambda s: s[0].cast("string")), "->").alias("path"),
        F.size("sequence").alias("pages"),
        F.col("freq").alias("sessions"),
        (F.col("freq") / n).alias("share"),
    )


def frequent_page_paths(spark: SparkSession, data_dir: str, support: str = PATH_SUPPORT) -> DataFrame:
    """The page paths of any length that at least 2% of all sessions follow."""
    actions = Tables(spark, data_dir).user_visit_action
    steps = F.array_sort(F.collect_list(F.struct("action_time", "page_id")))
    sessions = actions.groupBy("session_id").agg(F.transform(steps, lambda s: s["page_id"]).alias("pages"))
    return frequent_paths(sessions, support)
