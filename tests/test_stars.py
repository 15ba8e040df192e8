"""Reports on stars against brute-force versions, over stars made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from eventlens.operators import stars
from eventlens.operators.staging import stage_events
from eventlens.schema import RAW_TABLE
from eventlens.session import checkpoint_root


@pytest.fixture
def staged(spark):
    checkpoint_root(spark)

    def build(pairs, kind="WatchEvent"):
        """Staged events of one type from (actor id, repository id) pairs."""
        at = datetime(2026, 9, 1, tzinfo=timezone.utc)
        events = [
            {"id": str(i), "type": kind, "actor": {"id": a}, "repo": {"id": r, "name": f"made/up-{i}"}, "created_at": at}
            for i, (a, r) in enumerate(pairs)
        ]
        return stage_events(spark.createDataFrame(events, RAW_TABLE))

    return build


def best_partners(pairs, k=5):
    by_repo = defaultdict(set)
    for actor, repo in pairs:
        by_repo[repo].add(actor)
    expected = set()
    for repo, own in by_repo.items():
        shared = [(len(own & others), len(own | others), o) for o, others in by_repo.items() if o != repo and own & others]
        shared.sort(key=lambda x: (-x[0] / x[1], -x[0], x[2]))
        expected |= {(repo, i + 1, o, n, n / either) for i, (n, either, o) in enumerate(shared[:k])}
    return expected


@pytest.mark.parametrize("busy_stars", [1000, 12, 3, 0])
@pytest.mark.parametrize("seed", [1, 2])
def test_related_repos(staged, busy_stars, seed):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(60), int(rnd.paretovariate(0.7))) for _ in range(400)]
    repos = sorted({r for _, r in pairs}) + list(range(10**6, 10**6 + 40))
    # Accounts that star everything, or every other repository.
    pairs += [(900, r) for r in repos] + [(901, r) for r in repos] + [(902, r) for r in repos[::2]]
    found = stars.related_repos(staged(pairs + pairs[:50]), busy_stars=busy_stars)
    assert {tuple(r) for r in found.collect()} == best_partners(pairs)


def test_influence_equals_the_dense_solution(spark, staged):
    rnd = random.Random(3)
    pushes = sorted({(rnd.randrange(30), int(rnd.paretovariate(0.8)) % 50) for _ in range(90)})
    given = sorted({(rnd.randrange(45), int(rnd.paretovariate(0.6)) % 60) for _ in range(200)})
    links = [(("repo", r), ("actor", a)) for a, r in pushes] + [(("actor", a), ("repo", r)) for a, r in given]
    nodes = sorted({n for link in links for n in link})
    place = {n: i for i, n in enumerate(nodes)}
    flow = np.zeros((len(nodes), len(nodes)))
    for source, target in links:
        flow[place[target], place[source]] = 1
    outgoing = flow.sum(axis=0)
    flow = np.where(outgoing > 0, flow / np.maximum(outgoing, 1), 1 / len(nodes))
    expected = np.linalg.solve(np.eye(len(nodes)) - 0.85 * flow, np.full(len(nodes), 0.15 / len(nodes)))
    both = staged(given + given[:9]).union(staged(pushes, "PushEvent"))
    rows = stars.repo_influence(both).collect()
    assert {r.repo_id for r in rows} == {i for kind, i in nodes if kind == "repo"}
    for r in rows:
        assert r.influence == pytest.approx(expected[place["repo", r.repo_id]], rel=1e-4)
        assert r.stars == len({a for a, repo in given if repo == r.repo_id})


def test_lockstep_groups(staged):
    rnd = random.Random(4)
    sets = {a: {int(rnd.paretovariate(0.5)) for _ in range(rnd.randrange(1, 9))} for a in range(300)}
    # Made-up groups that star a list of their own on order, each account with small changes.
    for group in range(12):
        listed = [10**7 + 100 * group + i for i in range(8)]
        for a in range(12):
            sets[1000 + 20 * group + a] = set(rnd.sample(listed, 7)) | {rnd.randrange(50)}
    sets[5000] = sets[5001] = {7, 8, 9}
    accounts = sorted(a for a, s in sets.items() if len(s) >= 3)
    root = dict(zip(accounts, accounts))

    def top(a):
        while root[a] != a:
            a = root[a]
        return a

    partnered = set()
    for i, a in enumerate(accounts):
        for b in accounts[i + 1 :]:
            if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b]):
                partnered |= {a, b}
                low, high = sorted((top(a), top(b)))
                root[high] = low
    rows = stars.lockstep_groups(staged([(a, r) for a, s in sets.items() for r in s])).collect()
    found = {r.actor_id: r for r in rows}
    assert set(found) <= partnered and len(found) >= 0.9 * len(partnered)
    members = defaultdict(set)
    for a, r in found.items():
        assert r.stars == len(sets[a])
        members[r.group_id].add(a)
    for name, group in members.items():
        assert name == min(group) and len(group) >= 2 and len({top(a) for a in group}) == 1


def test_without_stars(staged):
    pushes = staged([(1, 2)], "PushEvent")
    assert stars.related_repos(pushes).count() == 0
    assert stars.lockstep_groups(pushes).count() == 0
    assert [(r.repo_id, r.stars) for r in stars.repo_influence(pushes).collect()] == [(2, 0)]
    assert stars.repo_influence(pushes.limit(0)).count() == 0
