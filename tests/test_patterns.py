import itertools
import os
import random
from collections import Counter

import pytest

from clickscope.plans import patterns
from clickscope.plans.sqlparts import CATEGORIES_SQL, KIND_SQL
from tests.oracle import duck


def _rules(baskets, least):
    """Every frequent set grown one item at a time, by counting all baskets."""
    frequent, sizes = {}, [frozenset([i]) for i in {i for b in baskets for i in b}]
    while sizes:
        held = {s: n for s in sizes if (n := sum(s <= b for b in baskets)) >= least}
        frequent |= held
        sizes = list({a | b for a, b in itertools.combinations(held, 2) if len(a | b) == len(a) + 1})
    n = len(baskets)
    return {
        (",".join(sorted(s - {c})), c): (k, k / n, k / frequent[s - {c}], k / frequent[s - {c}] / (frequent[frozenset([c])] / n))
        for s, k in frequent.items() if len(s) > 1 for c in s
    }


def _same_rules(df, want):
    got = {(r.antecedent, r.consequent): (r.baskets, r.support, r.confidence, r.lift) for r in df.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_order_rules_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    baskets = [frozenset(x) for x in duck(folder, f"SELECT {CATEGORIES_SQL} AS c FROM user_visit_action WHERE {KIND_SQL} = 'order'")["c"] if len(x)]
    _same_rules(patterns.order_basket_rules(spark, folder), _rules(baskets, max(1, -(-2 * len(baskets) // 1000))))


def test_sets_at_the_limit_are_frequent(spark):
    for n, support in ((1000, "0.007"), (50, "0.1"), (30, "0.1"), (7, "0.3")):
        least = next(k for k in range(n + 1) if k * 10_000 >= int(float(support) * 10_000) * n)
        baskets = [frozenset("abcd")] * least + [frozenset("ab")] * (least - 1) + [frozenset("xy")] * (least - 1)
        baskets += [frozenset([""])] * (n - len(baskets))
        df = spark.createDataFrame([(list(b),) for b in baskets], "items array<string>")
        _same_rules(patterns.basket_rules(df, support), _rules(baskets, least))
    assert patterns.basket_rules(df.limit(0)).count() == 0


def _follows(pages, path):
    rest = iter(pages)
    return all(p in rest for p in path)


def test_paths_match_brute_force(spark):
    chance = random.Random(1)
    sessions = [[chance.choice([1, 1, 2, 3, 4]) for _ in range(chance.randrange(1, 9))] for _ in range(120)] + [[5] * 400]
    df = spark.createDataFrame([(s,) for s in sessions], "pages array<long>")
    got = {r.path: (r.pages, r.sessions, r.share) for r in patterns.frequent_paths(df, "0.1").collect()}
    want, paths = {}, [(p,) for p in range(1, 6)]
    while paths:
        held = {p: n for p in paths if (n := sum(_follows(s, p) for s in sessions)) * 10 >= len(sessions)}
        want |= {"->".join(map(str, p)): (len(p), n, n / len(sessions)) for p, n in held.items() if len(p) > 1}
        paths = [(*p, q) for p in held for q in range(1, 6)]
    assert got == want


def test_path_mining_is_dealt_over_many_tasks(spark, monkeypatch):
    """Also where the sessions come from one small file, what follows each page is looked into by another task."""
    tasks, mine = [], patterns.PrefixSpan.findFrequentSequentialPatterns
    monkeypatch.setattr(patterns.PrefixSpan, "findFrequentSequentialPatterns", lambda self, rows: tasks.append(rows.rdd.getNumPartitions()) or mine(self, rows))
    assert patterns.frequent_paths(spark.createDataFrame([([1, 2],)] * 50, "pages array<long>").coalesce(1)).count() == 1
    assert tasks == [patterns.LEAST_MINING_TASKS]


def test_paths_of_a_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = {tuple(map(int, r.path.split("->"))): r.sessions for r in patterns.frequent_page_paths(spark, folder).collect()}
    log = duck(folder, "SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages FROM user_visit_action GROUP BY 1")["pages"]
    counts = Counter(pair for pages in log for pair in {(int(a), int(b)) for a, b in itertools.combinations(pages, 2)})
    assert {p: n for p, n in rows.items() if len(p) == 2} == {p: n for p, n in counts.items() if n * 50 >= len(log)}
    for path, n in rows.items():
        assert len(path) == 2 or all(rows[path[:i] + path[i + 1 :]] >= n for i in range(len(path)))
