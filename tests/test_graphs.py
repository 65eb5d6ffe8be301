"""Tests comparing graph and similarity operators with brute-force results on graphs with hubs and long chains."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from forgepulse.operators import graph, similarity
from forgepulse.operators.lockstep import find_partners
from forgepulse.operators.similarity import candidate_pairs, nearest_items
from tests.support import collect_multiset, make_df, collect_rows


def generate_memberships(seed: int) -> list[tuple[int, int]]:
    """Generate (member, item) pairs where members have from one to all items and nearly all share a hub item."""
    rng = Random(seed)
    degrees = [60, 45, 45, 30, 20, 12, *rng.choices(range(1, 8), k=90)]
    pairs = {
        (member, item)
        for member, degree in enumerate(degrees)
        for item in rng.sample(range(-10, 50), degree)
    }
    return sorted(pairs | {(member, 0) for member in range(3, len(degrees))})


def test_connected_components_handles_long_chain_star_and_small_components(spark):
    chain = Random(0).sample(range(-100, 200), 300)
    star = range(1000, 1100)
    edges = [
        *pairwise(chain),
        *[(1050, leaf) for leaf in star],
        (5000, 5000),
        (2**63 - 1, -(2**63)),
    ]
    groups = [chain, star, [5000], [2**63 - 1, -(2**63)]]
    components_df = graph.connected_components(
        make_df(spark, edges * 2, "a bigint, b bigint"), "a", "b"
    )
    assert collect_multiset(components_df, "node", "component", "size") == Counter(
        (n, min(g), len(g)) for g in groups for n in g
    )


@pytest.mark.parametrize("iterations", [1, 6])
def test_pagerank_matches_synchronous_power_iteration(spark, iterations):
    edges = generate_memberships(0)
    adjacency = defaultdict(list)
    for member, item in edges:
        adjacency["member", member].append(("item", item))
        adjacency["item", item].append(("member", member))
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        contributions = {
            node: score / len(adjacency[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * sum(map(contributions.get, neighbours))
            for node, neighbours in adjacency.items()
        }

    ranks_df = graph.bipartite_pagerank(
        make_df(spark, edges, "a bigint, b bigint"), "a", "b", iterations, 0.85
    )
    expected = {item: score for (side, item), score in scores.items() if side == "item"}
    assert dict(collect_rows(ranks_df, "b", "score")) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("seed", "fan_out", "max_wide"),
    [(1, 1, 99), (2, 5, 99), (3, 5, 3), (4, 50, 9), (5, 99, 1)],
)
def test_nearest_items_are_exact_across_fan_out_thresholds(
    spark, monkeypatch, seed, fan_out, max_wide
):
    monkeypatch.setattr(similarity, "_BLOCK_PROFILES", 16)
    monkeypatch.setattr(similarity, "_OFFERS_AT_ONCE", 5)
    pairs, limit = generate_memberships(seed), 3
    members_by_item = defaultdict(set)
    for member, item in pairs:
        members_by_item[item].add(member)
    expected = Counter()
    for item, members in members_by_item.items():
        candidates = [
            (
                len(members & other_members) / len(members | other_members),
                len(members & other_members),
                -other,
            )
            for other, other_members in members_by_item.items()
        ]
        top_matches = sorted(
            (row for row in candidates if row[1] >= 2 and -row[2] != item), reverse=True
        )[:limit]
        expected.update(
            (item, rank, -other, shared, score)
            for rank, (score, shared, other) in enumerate(top_matches, 1)
        )

    nearest_df = nearest_items(
        make_df(spark, pairs, "member bigint, item bigint"), limit, fan_out, max_wide
    )
    assert (
        collect_multiset(nearest_df, "item", "position", "other", "shared", "jaccard")
        == expected
    )


def test_candidate_pairs_scale_linearly_with_items_for_high_degree_members(spark):
    def count_candidate_pairs(degree: int) -> int:
        rows = [
            (member, item)
            for member in range(30)
            for item in Random(member).sample(range(5 * degree), degree)
        ]
        return candidate_pairs(
            make_df(spark, rows, "member bigint, item bigint"), 10, 512, 512
        ).count()

    assert (
        count_candidate_pairs(1200)
        < 2.1 * count_candidate_pairs(600)
        <= 2.1 * 3000 * 11
    )


def test_lockstep_clique_has_exact_partner_counts_and_one_edge_per_member(spark):
    visits = [
        (member, item, 10_000 * item + member % 900)
        for member in range(6000)
        for item in range(3)
    ]
    partners = find_partners(
        make_df(spark, visits, "member bigint, item bigint, second bigint"), 900, 3
    )
    assert collect_multiset(partners.counts, "partner_count") == {(5999,): 6000}
    assert partners.links.count() == 6000


def test_staggered_lockstep_group_has_exact_partner_counts_and_linear_edge_count(spark):
    visits = [
        (member, item, 10_000 * item + member)
        for member in range(3000)
        for item in range(3)
    ]
    partners = find_partners(
        make_df(spark, visits, "member bigint, item bigint, second bigint"), 900, 3
    )
    assert dict(collect_rows(partners.counts)) == {
        member: min(member, 900) + min(2999 - member, 900) for member in range(3000)
    }
    # At most six edges per member: its own, plus one per tile (two on the host side, three on the guest side).
    assert partners.links.count() <= 6 * 3000


@pytest.mark.parametrize(
    ("min_items", "quiet_visits", "tile_rows"),
    [(1, 12, 4), (3, 0, 99), (3, 12, 4), (3, 99, 1)],
)
def test_find_partners_matches_brute_force(spark, min_items, quiet_visits, tile_rows):
    rng, max_gap = Random(min_items), 100
    visit_times = {
        member: {
            item: rng.randrange(-4, 4) * 50 + rng.randrange(2)
            for item in rng.sample(range(8), degree)
        }
        for member, degree in enumerate(rng.choices(range(1, 8), k=40))
    }
    visit_times |= {
        100 + duplicate_index: visit_times[duplicate_index % 12]
        for duplicate_index in range(20)
    }
    visit_times |= {
        200 + member: dict.fromkeys(range(4), 5000 + member * 20)
        for member in (0, 1, 2, 7, 8, 30, 31, 50)
    }
    expected = Counter(
        (a, b)
        for a, b in combinations(visit_times, 2)
        if sum(
            abs(visit_times[a][item] - visit_times[b][item]) <= max_gap
            for item in visit_times[a].keys() & visit_times[b].keys()
        )
        >= min_items
    )
    visits = [
        (member, item, second)
        for member, item_times in visit_times.items()
        for item, second in item_times.items()
    ]
    visits = make_df(spark, visits, "member bigint, item bigint, second bigint")
    partners = find_partners(visits, max_gap, min_items, quiet_visits, tile_rows)
    assert (
        dict(collect_rows(partners.counts))
        == Counter(member for pair in expected for member in pair)
        != {}
    )
    assert find_connected_components(
        collect_rows(partners.links)
    ) == find_connected_components(expected)


def find_connected_components(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components
