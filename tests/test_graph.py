"""Test graph algorithms against brute-force implementations on sample data and synthetic edge-case graphs."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from fanpulse.graph import cascades, communities, components, influence, reach
from fanpulse.queries.hashtags import HASHTAG_PAIRS_SQL
from fanpulse.queries.sql import LINKS_CTE
from fanpulse.sources.datasets import read_tweets
from tests.support import (
    at,
    collect_records,
    sample_dir,
    sql_records,
    stored,
    make_stored_rows,
    collect_sorted_tuples,
    write_dataset,
)


def retweet_rows(edges: list[tuple]) -> list[dict]:
    """Build tweet and retweet rows from (author, retweeter, offset in seconds) edges."""
    originals = [
        {"tweet_id": f"by {author}", "user_handle": author}
        for author in sorted({edge[0] for edge in edges})
    ]
    return originals + [
        {
            "is_retweet_id": f"by {author}",
            "user_handle": user,
            "created_ts": seconds and at(seconds),
        }
        for author, user, seconds in edges
    ]


def make_edge_case_rows() -> list[dict]:
    rng = random.Random(5)
    edges = [("hub", f"fan {n}", 50 + n) for n in range(40)]
    edges += [
        (f"fan {rng.randrange(60)}", f"fan {rng.randrange(60)}", rng.randrange(40, 99))
        for _ in range(50)
    ]
    edges += [(f"chain {n:02d}", f"chain {n + 1:02d}", 1) for n in range(60)]
    edges += [
        ("hub", "late", 900),
        ("fan 0", "late", 50),
        ("late", "beyond", 60),
        ("hub", "undated", None),
    ]
    edges += [
        ("self", "self", 1),
        ("hub", None, 1),
        ("fan 1", "hub", 70),
        ("", "😀", 1),
        ("ｚ", "😀", 1),
    ]
    cliques = [[f"{letter}{n}" for n in range(5)] for letter in "abcd"]
    tags = [
        *cliques * 3,
        ["a0", "b0"],
        ["B1", "c1", None, "b1"],
        ["x", "y"],
        ["alone"],
        [],
        None,
    ]
    tags += [["hot", f"leaf{n}"] for n in range(15)]
    return retweet_rows(edges) + [{"hashtags": hashtags} for hashtags in tags]


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path):
    if request.param == "sample":
        return sample_dir("sf0.01")
    request.getfixturevalue("as_if_large")
    return write_dataset(
        tmp_path,
        stored_tweets=(
            make_stored_rows(*make_edge_case_rows())
            if request.param == "awkward"
            else []
        ),
    )


def load_edges(data_dir: str) -> list[tuple]:
    rows = sql_records(
        data_dir, f"WITH {LINKS_CTE} SELECT author, retweeter, created_ts FROM links"
    )
    return [tuple(row.values()) for row in rows]


def exact_page_rank(edges: list[tuple]) -> dict[str, float]:
    index = {
        user: n for n, user in enumerate({user for edge in edges for user in edge[:2]})
    }
    adjacency = np.zeros((len(index), len(index)))
    for author, retweeter, _ in edges:
        adjacency[index[author], index[retweeter]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(index), 0.15),
    )
    return dict(zip(index, scores / len(index)))


def test_influence_matches_exact_page_rank(spark, data_dir):
    edges = load_edges(data_dir)
    rows = collect_sorted_tuples(
        influence.retweet_influence(read_tweets(spark, data_dir))
    )
    assert {user: score for user, score, _ in rows} == pytest.approx(
        exact_page_rank(edges), rel=0.001
    )
    assert Counter({user: count for user, _, count in rows}) == Counter(
        author for author, _, _ in edges
    )


def test_influence_converges_on_graph_with_closed_cycle(spark):
    edges = [("a", "b", 1), ("b", "a", 1), ("a", "c", 1), ("d", "e", 1)]
    scores = dict(
        collect_sorted_tuples(
            influence.retweet_influence(stored(spark, *retweet_rows(edges))),
            "user_handle",
            "score",
        )
    )
    assert scores == pytest.approx(exact_page_rank(edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_connected_components(spark, data_dir):
    user_components = {}
    for author, retweeter, _ in load_edges(data_dir):
        merged = user_components.get(author, {author}) | user_components.get(
            retweeter, {retweeter}
        )
        user_components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (user, min(component), len(component))
        for user, component in user_components.items()
    )
    assert (
        collect_sorted_tuples(
            components.retweet_components(read_tweets(spark, data_dir))
        )
        == expected
    )


def test_rumour_reach(spark, data_dir):
    out_edges = defaultdict(list)
    for author, retweeter, time in load_edges(data_dir):
        if time:
            out_edges[author].append((retweeter, time))
    origin = min(
        out_edges, key=lambda author: (-len(out_edges[author]), author), default=None
    )

    hops = {(origin, datetime.min): 0}
    queue = list(hops)
    for user, time in queue:
        for arrival in out_edges.get(user, []):
            if arrival[1] >= time and arrival not in hops:
                hops[arrival] = hops[user, time] + 1
                queue.append(arrival)
    arrivals = defaultdict(list)
    for (user, time), count in hops.items():
        arrivals[user].append((time, count))
    expected = [
        (user, origin, *map(min, zip(*paths)))
        for user, paths in arrivals.items()
        if user != origin
    ]
    assert collect_sorted_tuples(
        reach.rumour_reach(read_tweets(spark, data_dir))
    ) == sorted(expected)


def test_earliest_arrivals_prunes_converged_subgraph_on_long_chain(spark, monkeypatch):
    monkeypatch.setattr(reach, "HOPS_PER_PRUNING", 4)
    edge_counts = []
    original_by_sender = reach._by_sender

    def spy_by_sender(edges, tables):
        saved_edges = original_by_sender(edges, tables)
        edge_counts.append(saved_edges.count())
        return saved_edges

    monkeypatch.setattr(reach, "_by_sender", spy_by_sender)
    fan_edges = [
        (sender, f"fan{n}", 50)
        for n in range(2_000)
        for sender in ("c0", f"fan{(n + 1) % 2_000}")
    ]
    chain_edges = [(f"c{n}", f"c{n + 1}", n) for n in range(10)]
    edges = spark.createDataFrame(
        [*fan_edges, *chain_edges, ("c10", "fan7", 20)],
        "node string, target string, time int",
    )
    fan_arrivals = [(f"fan{n}", 20 if n == 7 else 50, 1) for n in range(2_000)]
    assert collect_sorted_tuples(reach.earliest_arrivals(edges, "c0")) == sorted(
        fan_arrivals + [(f"c{n + 1}", n, n + 1) for n in range(10)]
    )
    assert edge_counts == [4_011, 7, 3]


def test_cascades_resolve_long_chains_and_return_null_for_cycles(spark, as_if_large):
    parents = {f"c{n}": f"c{n - 1}" for n in range(1, 131)}
    parents |= {
        "c0": None,
        "lost": "gone",
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "tail": "x",
    }
    tweets = stored(
        spark,
        *(
            {"tweet_id": tweet_id, "is_retweet_id": parent}
            for tweet_id, parent in parents.items()
        ),
    )
    expected = [(f"c{n}", "c0", n, True, 130) for n in range(1, 131)] + [
        ("lost", "gone", 1, False, 1)
    ]
    expected += [
        (tweet_id, None, None, None, None)
        for tweet_id in ("self", "x", "y", "z", "tail")
    ]
    assert collect_sorted_tuples(cascades.retweet_cascades(tweets)) == sorted(expected)


def modularity(graph: dict, community: dict) -> float:
    volume, internal_weight = Counter(), 0
    for node, neighbours in graph.items():
        volume[community[node]] += neighbours.total()
        internal_weight += sum(
            weight
            for other, weight in neighbours.items()
            if community[other] == community[node]
        )
    return internal_weight / volume.total() - sum(
        (vol / volume.total()) ** 2 for vol in volume.values()
    )


def sequential_louvain_modularity(graph: dict) -> float:
    community = {node: node for node in graph}
    volume = Counter({node: neighbours.total() for node, neighbours in graph.items()})
    total_weight, moved = volume.total(), True
    while moved:
        moved = False
        for node, neighbours in graph.items():
            current, strength, weight_to = (
                community[node],
                neighbours.total(),
                Counter(),
            )
            for other, weight in neighbours.items():
                weight_to[community[other]] += weight * (other != node)
            volume[current] -= strength
            community[node] = max(
                [current, *weight_to],
                key=lambda c: weight_to[c] * total_weight - volume[c] * strength,
            )
            volume[community[node]] += strength
            moved |= community[node] != current
    coarse_graph = defaultdict(Counter)
    for node, neighbours in graph.items():
        for other, weight in neighbours.items():
            coarse_graph[community[node]][community[other]] += weight
    return (
        modularity(graph, community)
        if len(coarse_graph) == len(graph)
        else sequential_louvain_modularity(coarse_graph)
    )


def assert_modularity_near_baseline(spark, data_dir: str) -> None:
    graph = defaultdict(Counter)
    for pair in sql_records(data_dir, f"{HASHTAG_PAIRS_SQL} ORDER BY ALL"):
        graph[pair["tag_a"]][pair["tag_b"]] = graph[pair["tag_b"]][pair["tag_a"]] = (
            pair["n"]
        )
    rows = collect_records(
        communities.hashtag_communities(read_tweets(spark, data_dir))
    )
    assert sorted((row["tag"], row["strength"]) for row in rows) == sorted(
        (tag, graph[tag].total()) for tag in graph
    )

    members = defaultdict(list)
    for row in rows:
        members[row["community"], row["community_size"]].append(row["tag"])
    assert all(
        (min(tags), len(tags)) == label_and_size
        for label_and_size, tags in members.items()
    )
    if rows:
        actual_modularity = modularity(
            graph, {row["tag"]: row["community"] for row in rows}
        )
        assert actual_modularity > sequential_louvain_modularity(graph) - 0.05


def test_community_modularity_is_close_to_sequential_louvain(spark, data_dir):
    assert_modularity_near_baseline(spark, data_dir)


def test_community_detection_tolerates_noisy_edges(spark, tmp_path):
    rng = random.Random(1)

    def make_tag_pair(topic: int) -> list[str]:
        other_topic = topic if rng.random() < 0.55 else rng.randrange(8)
        return [f"{topic}-{rng.randrange(300)}", f"{other_topic}-{rng.randrange(300)}"]

    rows = make_stored_rows(
        *({"hashtags": make_tag_pair(n % 8)} for n in range(24_000))
    )
    assert_modularity_near_baseline(spark, write_dataset(tmp_path, stored_tweets=rows))


def test_communities_do_not_depend_on_partitioning(spark, configure):
    tweets = stored(spark, *make_edge_case_rows())
    baseline = collect_sorted_tuples(communities.hashtag_communities(tweets))
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_sorted_tuples(communities.hashtag_communities(tweets.repartition(5)))
        == baseline
    )
    assert ("y", 1, "x", 2) in baseline
