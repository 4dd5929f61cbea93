"""Results do not depend on how the input is partitioned or ordered."""

from pyspark.sql import functions as F

from clickscope.operators import actions as act
from clickscope.operators.funnel import flow_steps, page_conversion
from clickscope.operators.sequences import transition_counts
from clickscope.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is None, str(x)) for x in r])


def _layouts(df):
    yield df.repartition(1)
    yield df.repartition(17, "page_id")
    yield df.orderBy(F.xxhash64(*df.columns)).repartition(5)


def test_rankings_and_moves_ignore_partitioning(spark, odd):
    actions = Tables(spark, odd).user_visit_action
    results = [
        (
            _rows(act.top_categories(a, 10)),
            _rows(act.top_category_sessions(a, act.top_categories(a, 10), 10)),
            _rows(transition_counts(a)),
        )
        for a in _layouts(actions)
    ]
    assert all(r == results[0] for r in results[1:])


def test_step_transitions_never_exceed_views(spark, odd):
    actions = Tables(spark, odd).user_visit_action
    conv = page_conversion(actions, flow_steps(spark, "1,2,3,4,5,6,7"))
    assert conv.where(F.col("transitions") > F.col("views")).count() == 0
    assert conv.where(F.col("ratio") > 1).count() == 0
