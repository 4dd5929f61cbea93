import os

import numpy as np
import pytest

from clickscope.plans import graphs
from clickscope.plans.activity import PAGE_TRANSITION_COUNTS_SQL
from tests.oracle import duck


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _moves(folder):
    m = duck(folder, PAGE_TRANSITION_COUNTS_SQL)
    return [(int(a), int(b), float(w)) for a, b, w in zip(m["from_page"], m["to_page"], m["transitions"])]


def test_page_rank_is_the_fixed_point(spark, folder):
    moves = _moves(folder)
    nodes = sorted({a for a, _, _ in moves} | {b for _, b, _ in moves})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in moves:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has, None] * w[has] / out[has, None]).sum(0)
        new = 0.15 / n + 0.85 * (flow + r[~has].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            break
        r = new
    got = {x.page_id: x.rank for x in graphs.page_rank_on_transitions(spark, folder).collect()}
    assert set(got) == set(nodes)
    for p in nodes:
        assert abs(got[p] - r[idx[p]]) < 1e-9


def test_reach_probability_is_the_least_solution(spark, folder):
    moves = _moves(folder)
    views = duck(folder, "SELECT page_id, count(*) AS v FROM user_visit_action GROUP BY 1")
    pages = sorted(int(p) for p in views["page_id"])
    vmap = dict(zip(views["page_id"].astype(int), views["v"].astype(float)))
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    pm = np.zeros((n, n))
    for a, b, c in moves:
        if a in idx and b in idx:
            pm[idx[a], idx[b]] += c / vmap[a]
    h = np.zeros(n)
    h[idx[7]] = 1
    for _ in range(20000):
        new = pm @ h
        new[idx[7]] = 1
        if np.abs(new - h).max() < 1e-15:
            break
        h = new
    got = {x.page_id: x.reach_prob for x in graphs.funnel_reach_probability(spark, folder).collect()}
    assert set(got) == set(pages)
    for p in pages:
        assert abs(got[p] - h[idx[p]]) < 1e-9, p


def test_co_click_components_match_brute_force(spark, folder):
    pairs = duck(
        folder,
        "WITH c AS (SELECT DISTINCT session_id, click_product_id AS p FROM user_visit_action WHERE click_product_id > -1) "
        "SELECT a.p AS p, b.p AS q FROM c a JOIN c b ON a.session_id = b.session_id AND a.p < b.p "
        "GROUP BY 1, 2 HAVING count(*) >= 5",
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, q in zip(pairs["p"].astype(int), pairs["q"].astype(int)):
        rp, rq = find(p), find(q)
        if rp != rq:
            parent[max(rp, rq)] = min(rp, rq)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    want = {x: (min(ms), len(ms)) for ms in members.values() for x in ms}
    got = {r.product_id: (r.component_id, r.component_size) for r in graphs.co_click_product_components(spark, folder).collect()}
    assert got == want


def test_sessions_of_any_length_give_all_their_pairs(spark, monkeypatch):
    # Made-up clicks: one heavy session and a few light ones.
    rows = [("heavy", p) for p in range(1, 40)] + [("heavy2", p) for p in range(30, 45)]
    rows += [("s1", 1), ("s1", 2), ("s2", 1), ("s2", 2), ("s2", 3), ("s3", 5), ("s4", 2), ("s4", 3), ("s4", 3)]
    clicks = spark.createDataFrame(rows, "session_id string, product_id long")
    monkeypatch.setattr(graphs, "CHUNK_PRODUCTS", 7)
    monkeypatch.setattr(graphs, "BLOCK_ROWS", 20)
    got = {(r.p, r.q): r.n for r in graphs.co_click_counts(clicks).collect()}
    sessions = {}
    for s, p in rows:
        sessions.setdefault(s, set()).add(p)
    want = {}
    for ps in sessions.values():
        for a in ps:
            for b in ps:
                if a < b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_components_of_long_paths_and_stars(spark):
    # Made-up graph: a shuffled path of 200 nodes, a star, and an isolated pair.
    import random

    rng = random.Random(3)
    order = list(range(1000, 1200))
    rng.shuffle(order)
    edges = [(a, b) for a, b in zip(order, order[1:])]
    edges += [(5000, 5000 + i) for i in range(1, 30)]
    edges += [(9, 8)]
    df = spark.createDataFrame(edges, "p long, q long")
    got = {r.node: r.component for r in graphs.connected_components(df).collect()}
    assert {got[n] for n in range(1000, 1200)} == {1000}
    assert {got[n] for n in range(5000, 5030)} == {5000}
    assert got[9] == got[8] == 8
    assert len(got) == 200 + 30 + 2


def test_sparse_series_agrees_with_doubling(spark, sf001, monkeypatch):
    dense = {r.page_id: r.rank for r in graphs.page_rank_on_transitions(spark, sf001).collect()}
    monkeypatch.setattr(graphs, "DENSE_PAGE_LIMIT", 0)
    monkeypatch.setattr(graphs, "TOLERANCE", 1e-11)
    sparse = {r.page_id: r.rank for r in graphs.page_rank_on_transitions(spark, sf001).collect()}
    assert set(dense) == set(sparse)
    for p in dense:
        assert abs(dense[p] - sparse[p]) < 1e-8
