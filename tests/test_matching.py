"""Test fuzzy name matching, alias resolution, neighbours and regions against brute-force references."""

import math
import random
from itertools import pairwise

import pytest

from airtally.operators import names
from airtally.operators.components import connected_components
from airtally.queries import cleaning, cleaning_sql
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_input_df,
    collect_sorted_rows,
    settings,
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_closest_match(name: str, known_names: list[str]) -> tuple:
    distance, match = min(
        (edit_distance(name, candidate), candidate) for candidate in known_names
    )
    return (match, distance) if distance <= 2 else (None, None)


def great_circle_distance_km(a: tuple, b: tuple) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(math.dist(to_unit_vector(*a[1:]), to_unit_vector(*b[1:])) / 2, 1)
        )
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def group_nodes_by_label(rows) -> set[frozenset]:
    return {
        frozenset(node for node, node_label in rows if node_label == label)
        for _, label in rows
    }


def generate_locations() -> list[tuple]:
    rng = random.Random(3)
    points = [
        (rng.uniform(-1, 1), (rng.uniform(-3, 3) + 360) % 360 - 180) for _ in range(70)
    ]
    points += [(rng.uniform(88.7, 90), rng.uniform(-180, 180)) for _ in range(40)]
    points += [(-40 + 0.44 * step, 20.0) for step in range(40)]
    points += [
        (90.0, 0.0),
        (90.0, 77.0),
        (5.0, 180.0),
        (5.0, -180.0),
        *[(33.0, 33.0)] * 4,
    ]
    return [(f"city {i:03}", *point) for i, point in enumerate(points)]


@pytest.mark.parametrize("broadcast_limit", [-1, "100MB"])
def test_alias_suggestions_match_brute_force(spark, broadcast_limit):
    rng = random.Random(4)
    words = sorted(
        {"".join(rng.choices("abé😀", k=rng.randrange(1, 9))) for _ in range(400)}
    )
    known = ["", "x" * 150, "xy" * 64, "z" * 131, *words[::6]]
    unknown = [word for word in words if word not in known] + ["y" * 5000]
    unknown += [
        "x" * 148 + "yz",
        "x" * 148,
        "yx" * 64,
        "xy" * 65,
        "z" * 129,
        "z" * 128,
        "w" * 150,
    ]
    city_dfs = [
        spark.createDataFrame(zip(cities), ["city"]) for cities in (unknown, known)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        suggestions_df = names.suggest_aliases(*city_dfs)
    assert_same_rows(
        suggestions_df.collect(),
        [(name, *find_closest_match(name, known)) for name in unknown],
    )


def test_long_names_are_blocked_by_segment_not_length(spark, monkeypatch):
    monkeypatch.setattr(names, "LONGEST_SHORTENED", 12)
    rng = random.Random(6)
    known = [
        "".join(rng.choices("abcdefgh", k=rng.choice([11, 12, 13, 14, 30, 30])))
        for _ in range(120)
    ]

    def apply_edit(name: str) -> str:
        pos = rng.randrange(len(name) + 1)
        return name[:pos] + rng.choice(["", "x"]) + name[pos + rng.randrange(2) :]

    unknown = sorted(
        {apply_edit(apply_edit(rng.choice([name, apply_edit(name)]))) for name in known}
    )
    city_dfs = [
        spark.createDataFrame(zip(cities), ["city"]) for cities in (unknown, known)
    ]
    assert_same_rows(
        names.suggest_aliases(*city_dfs).collect(),
        [(n, *find_closest_match(n, known)) for n in unknown],
    )
    keys_df = names._blocking_keys(
        city_dfs[1].filter("length(city) = 30"), "city", 2, slack=0
    )
    assert keys_df.groupBy("form").count().filter("count > 1").isEmpty()


def test_suggests_closest_name_for_each_unlisted_city(spark, data_dir):
    conn = connect_duckdb(data_dir)
    known = [city for (city,) in conn.sql("SELECT city FROM locations").fetchall()]
    unlisted_sql = (
        f"SELECT city, n_rows FROM ({cleaning_sql.CITY_SPELLINGS}) WHERE NOT is_listed"
    )
    expected = [
        (city, n, *find_closest_match(city, known))
        for city, n in conn.sql(unlisted_sql).fetchall()
    ]
    assert_same_rows(cleaning.suggest_city_aliases(spark, data_dir).collect(), expected)


def test_resolves_long_alias_chains_and_flags_cycles(spark):
    chain = list(pairwise(f"name {i}" for i in range(41)))
    cycle = [(f"loop {i}", f"loop {(i + 1) % 16}") for i in range(16)] + [
        ("tail", "loop 3")
    ]
    resolved_df = names.resolve_alias_chains(
        make_input_df(spark, "city_aliases", chain + cycle)
    )
    expected = [(f"name {i}", "name 40", 40 - i, False) for i in range(40)]
    assert_same_rows(
        resolved_df.collect(),
        expected + [(name, None, None, True) for name, _ in cycle],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        list(pairwise(range(200)))
        + [(1000, leaf) for leaf in range(1001, 1100)]
        + [(7777, 7777)]
    )
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    labels_df = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    nodes = {node for edge in edges for node in edge}
    assert group_nodes_by_label(
        collect_sorted_rows(labels_df, "node", "component")
    ) == find_connected_components(nodes, edges)
