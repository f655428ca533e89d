"""Groups of coordinated raters against comparing every two users."""

import random

from cinecast.operators.coordination import coordinated_groups
from cinecast.session import Workspace


def test_groups_equal_all_pairs(spark):
    rng = random.Random(11)
    users = {}
    for _ in range(12):  # made-up rings whose members share most of their acts
        plan = {(rng.randrange(40), rng.randrange(30)) for _ in range(rng.randrange(4, 16))}
        for _ in range(rng.randrange(1, 9)):
            own = {a for a in plan if rng.random() < rng.choice([1.0, 0.8])} | {(rng.randrange(40), rng.randrange(30)) for _ in range(rng.randrange(5))}
            users[rng.randrange(10**6)] = own
    for u in range(60):
        users[u] = {(1, h) for h in rng.sample(range(30), rng.randrange(1, 6))}  # everybody rates the hit
    group = {u: u for u in users}
    linked = set()
    for a in users:
        for b in users:
            both = len(users[a] & users[b])
            if a < b and both >= 5 and 2 * both >= len(users[a] | users[b]):
                linked |= {a, b}
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {u: new if g == old else g for u, g in group.items()}
    sizes = list(group[u] for u in linked)
    expected = {(u, group[u], sizes.count(group[u])) for u in linked}
    rows = [(u, m, h) for u, acts in users.items() for m, h in acts]
    found = coordinated_groups(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, hour bigint"), Workspace.fresh(spark, "test"))
    assert set(map(tuple, found.collect())) == expected and len(set(sizes)) > 5
    nobody = spark.createDataFrame([], "user_id bigint, movie_id bigint, hour bigint")
    assert coordinated_groups(nobody, Workspace.fresh(spark, "test")).count() == 0
