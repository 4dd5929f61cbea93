import os
import random
from collections import defaultdict

import pytest

from clickscope.plans import rings
from clickscope.plans.ads import DAILY_AD_COUNTS_SQL
from tests.oracle import duck


def _rings(counts):
    """Peeling and searching with plain sets."""
    flagged = {u for _, u, _, n in counts if n > 100}
    links = {(u, (d, a)): n for d, u, a, n in counts if n >= 5 and u not in flagged}
    while True:
        users, ads = defaultdict(set), defaultdict(set)
        for u, a in links:
            users[u].add(a)
            ads[a].add(u)
        kept = {(u, a): n for (u, a), n in links.items() if len(users[u]) >= 3 and len(ads[a]) >= 3}
        if len(kept) == len(links):
            break
        links = kept
    found, rows = set(), set()
    for start in users:
        if start in found:
            continue
        ring, ahead = set(), [start]
        while ahead:
            u = ahead.pop()
            if u not in ring:
                ring.add(u)
                ahead += [v for a in users[u] for v in ads[a]]
        found |= ring
        rows |= {(u, min(ring), len(ring), len(users[u]), sum(links[u, a] for a in users[u])) for u in ring}
    return rows


def test_planted_rings_are_found(spark):
    """Made-up clicks: two rings, a chain that unravels, a user for the ban rule and many ordinary users."""
    chance, counts = random.Random(1), []
    for ring, members in (("x", ["", "b", "c", "d"]), ("y", ["7", "8", "9"])):
        counts += [(f"2026-03-0{day}", u, ring, 5 + day) for u in members for day in range(1, 5)]
    counts += [(f"2026-03-0{i}", f"chain{j}", "z", 9) for j in range(1, 8) for i in range(j, j + 3)]
    counts += [(f"2026-03-0{day}", "banned", "x", 101) for day in range(1, 5)]
    counts += [(f"2026-03-0{chance.randrange(1, 9)}", f"user{i}", str(chance.randrange(5)), chance.randrange(1, 7)) for i in range(300)]
    counts = list({c[:3]: c for c in counts}.values())
    got = {tuple(r) for r in rings.click_rings(spark.createDataFrame(counts, "day string, user_id string, ad_id string, click_count long")).collect()}
    assert got == _rings(counts)
    assert {(r[0], r[1]) for r in got} >= {("", ""), ("b", ""), ("7", "7"), ("9", "7")}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rings_of_a_folder(spark, data_root, name):
    folder = os.path.join(data_root, name)
    counts = list(duck(folder, DAILY_AD_COUNTS_SQL).itertuples(index=False, name=None))
    assert {tuple(r) for r in rings.ad_click_rings(spark, folder).collect()} == _rings(counts)
