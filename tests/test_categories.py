import os

import pytest

from clickscope.plans import categories
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_category_tree_matches_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(categories.category_tree_report(spark, folder), folder, categories.CATEGORY_TREE_REPORT_SQL)


def test_categories_that_form_a_circle(spark):
    tree = [(1, "top", None), (2, "below", 1), (3, "deeper", 2), (4, "a", 6), (5, "b", 4), (6, "c", 5), (7, "under the circle", 5), (8, "own parent", 8), (9, "lost", 99)]
    counts = [(str(i), i, 10 * i, 0) for i in range(1, 10)] + [(" 5", 100, 0, 1), ("", 200, 0, 0)]
    rows = categories.roll_up_categories(
        spark.createDataFrame(counts, "category_id string, click_count long, order_count long, pay_count long"),
        spark.createDataFrame(tree, "category_id long, category_name string, parent_id long"),
    ).collect()
    circle = 4 + 5 + 6 + 7
    assert {r.category_id: r.click_count for r in rows} == {1: 6, 2: 5, 3: 3, 4: circle, 5: circle, 6: circle, 7: 7, 8: 8, 9: 9, None: 300}
    assert all(r.order_count == 10 * r.click_count for r in rows if r.category_id)
    assert [tuple(r) for r in rows if r.category_id is None] == [(None, None, None, 300, 0, 1)]
    assert len(rows) == 10


def test_no_actions_and_no_categories(spark):
    counts = spark.createDataFrame([], "category_id string, click_count long, order_count long, pay_count long")
    tree = spark.createDataFrame([(1, "only", None)], "category_id long, category_name string, parent_id long")
    assert sorted(map(tuple, categories.roll_up_categories(counts, tree).collect()), key=str) == [(1, "only", None, 0, 0, 0), (None, None, None, 0, 0, 0)]
    assert [tuple(r) for r in categories.roll_up_categories(counts, tree.limit(0)).collect()] == [(None, None, None, 0, 0, 0)]
