import os

import pytest

from clickscope.plans import activity
from tests.oracle import duck


def _reached(pages, funnel):
    """Steps of ``funnel`` matched in order as a subsequence of ``pages``."""
    j = 0
    for p in pages:
        if j < len(funnel) and p == funnel[j]:
            j += 1
    return j


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("funnel", [(1, 2, 3, 4, 5, 6, 7), (3, 3, 5), (7, 1)])
def test_funnel_completion_matches_brute_force(spark, data_root, folder, funnel):
    d = os.path.join(data_root, folder)
    seqs = duck(d, "SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages FROM user_visit_action GROUP BY 1")
    want = [0] * len(funnel)
    for pages in seqs["pages"]:
        for j in range(_reached([int(p) for p in pages], list(funnel))):
            want[j] += 1
    got = activity.funnel_session_completion(spark, d, funnel=funnel).orderBy("step").collect()
    assert [r.step for r in got] == list(range(1, len(funnel) + 1))
    assert [r.page_id for r in got] == list(funnel)
    assert [r.sessions for r in got] == want
