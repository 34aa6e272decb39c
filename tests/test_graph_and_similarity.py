"""Tests that compare graph traversal and similarity search with brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from spoolhouse.operators.graph import connected_components, roll_up_tree
from spoolhouse.operators.similarity import find_similar_set_pairs
from spoolhouse.operators.typos import single_edit_links
from tests.support import sort_rows, collect_sorted


def reference_components(edges) -> dict:
    """Map each node to the minimum node of its connected component, omitting self-mappings."""
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:index] + b[index + 1 :] == a for index in range(len(b)))


def test_connected_components_with_long_chain_hub_and_random_edges(
    frame, tiny_hot_keys
):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, spoke) for spoke in range(300, 500)],
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    components_df = connected_components(frame(edges, "a long, b long"))
    assert collect_sorted(components_df) == sort_rows(
        reference_components(edges).items()
    )


def test_tree_rollup_with_deep_chain_hub_and_cycles(frame, tiny_hot_keys):
    parents = {0: None, **{node: node - 1 for node in range(1, 70)}}
    parents |= dict.fromkeys(range(100, 160), 33)
    parents |= {
        200: 404,
        201: 200,
        300: 300,
        301: 300,
        310: 311,
        311: 312,
        312: 310,
        313: 312,
    }
    amounts = {node: None if node in (69, 200, 201) else node for node in parents}

    def find_path_to_root(node) -> list | None:
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return None
            path.append(parents[path[-1]])
        return path

    paths = {node: find_path_to_root(node) for node in parents}
    expected = []
    for node, path in paths.items():
        subtree_amounts = [
            amounts[n]
            for n in parents
            if node in (paths[n] or ()) and amounts[n] is not None
        ]
        total = sum(subtree_amounts) if subtree_amounts else None
        expected.append(
            (node, path[-1], len(path) - 1, total) if path else (node, None, None, None)
        )

    nodes = [(node, parent, amounts[node]) for node, parent in parents.items()]
    rollup_df = roll_up_tree(
        frame(nodes, "node long, parent long, amount long"), ["amount"]
    )
    assert collect_sorted(rollup_df) == sort_rows(expected)


def test_single_edit_links_match_brute_force_components(frame):
    rng = random.Random(6)
    texts = {"".join(rng.choices("abc𠀀", k=rng.randrange(8))) for _ in range(250)}
    long_text = "".join(rng.choices("abc", k=300))
    for index in (0, 127, 128, 129, 255, 256, 299):
        base = str(index).ljust(4) + long_text[4:]
        texts |= {
            base,
            base[:index] + base[index + 1 :],
            base[:index] + "!" + base[index:],
        }
    texts = sorted(texts)

    edges = single_edit_links(
        frame(enumerate(texts), "node long, text string")
    ).collect()
    assert all(is_one_edit_apart(texts[a], texts[b]) for a, b in edges)
    pairs = combinations(range(len(texts)), 2)
    expected = [(a, b) for a, b in pairs if is_one_edit_apart(texts[a], texts[b])]
    assert reference_components(edges) == reference_components(expected)


def test_mutually_similar_texts_produce_linear_edge_count(frame):
    texts = [(i, "hall " + chr(0x4E00 + i)) for i in range(2000)]
    assert single_edit_links(frame(texts, "node long, text string")).count() == 1999


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 0.95])
def test_similar_set_pairs_match_brute_force_jaccard(frame, tiny_hot_keys, threshold):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(600)]
    sets = set()
    for size in [*range(1, 22), 26, 30, 35, 40, 60, 66, 75, 380, 420]:
        tokens = vocabulary[: max(45, size * 5 // 4)]
        base, edit_counts = set(rng.sample(tokens, size)), range(max(4, size // 4))
        sets |= {
            frozenset(base ^ set(rng.sample(tokens, rng.choice(edit_counts))))
            for _ in range(8)
        }
    sets.discard(frozenset())

    expected = {
        frozenset((a, b)): len(a & b) / len(a | b)
        for a, b in combinations(sets, 2)
        if Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }
    sets_df = frame([(sorted(items),) for items in sets], "items array<string>")
    actual = find_similar_set_pairs(sets_df, threshold).collect()
    assert len(actual) == len(expected)
    assert {
        frozenset(map(frozenset, pair)): similarity for *pair, similarity in actual
    } == expected


def test_sets_sharing_only_frequent_tokens_are_not_paired(frame):
    sets = [(["plant", "north", "hall", f"w{i}"],) for i in range(20_000)]
    assert find_similar_set_pairs(frame(sets, "items array<string>"), 0.8).isEmpty()
