"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallyworks.llm import jaccard_join
from tallyworks.llm.arrays import mix64
from tallyworks.llm.components import connected_components
from tallyworks.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tallyworks.llm.shingles import prefix_signatures
from tests.compare import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    result = []
    for node, component in find_connected_components(range(len(rows)), edges).items():
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        result.append(
            (
                rows[node][0],
                len(shingle_sets[node]),
                min(ids, default=None),
                len(component),
            )
        )
    return result


def test_similarity_threshold_is_inclusive(documents):
    words = [f"w{i}" for i in range(14)]
    texts = [
        " ".join(words),
        "\n".join(words[:12]).upper(),
        " ".join(words[3:]),
        "É a",
        "é a",
    ]
    result_df = jaccard_components(documents(list(enumerate(texts))))
    assert_rows_equal(
        result_df.select("doc_id", "n_shingles", "component_id"),
        [(0, 10, 0), (1, 8, 0), (2, 7, 2), (3, 1, 3), (4, 1, 4)],
    )


@pytest.mark.parametrize(
    "width, percent, shares, leaders",
    [(5, 80, (0.01, 0.1), 64), (2, 70, (0.05, 0.2), 1)],
)
def test_chains_clusters_boilerplate_and_edge_cases_match_brute_force(
    documents, width, percent, shares, leaders
):
    rng = random.Random(width)
    base_text = generate_text(rng, 70)
    boilerplate = generate_text(rng, 60)
    chain = [generate_text(rng, 80)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = chain + [
        apply_random_edits(rng, base_text, rng.randint(1, 14)) for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 30))}" for _ in range(50)
    ]
    texts += [generate_text(rng, rng.randint(1, 9), 2) for _ in range(80)]
    rows = assign_doc_ids(rng, texts) + EDGE_CASE_ROWS
    result_df = jaccard_components(
        documents(rows), width, percent, shares, leaders, 40_000
    )
    assert_rows_equal(
        result_df.drop("kept", "row_key"), brute_force(rows, width, percent)
    )


def test_drop_near_duplicates_keeps_min_id_and_all_blank_texts(documents):
    text = generate_text(random.Random(4), 100)
    docs = documents(
        [(3, text), (2, text + " more"), (2, text + " more"), (5, ""), (6, None)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id"), [(2,), (5,), (6,)])


def test_empty_input_has_no_components(documents):
    assert jaccard_components(documents([])).isEmpty()


def test_similar_sets_share_signature_within_overlap_bound():
    rng = random.Random(5)
    hashes = mix64(np.arange(1, 400, dtype=np.uint64))
    for _ in range(1500):
        vocab_size, percent = rng.choice([2, 5, 20, 40, 70, 300]), rng.choice(
            [50, 80, 100]
        )
        classes = np.sort(
            rng.choices(rng.choice([[1, 2, 3], [2], [3, 4]]), k=vocab_size)
        )
        sets = [[t for t in range(vocab_size) if rng.random() < 0.91] for _ in range(2)]
        overlap = len(set(sets[0]) & set(sets[1]))
        if overlap and 100 * overlap >= percent * len({*sets[0], *sets[1]}):
            signatures = [
                prefix_signatures(len(s), hashes[s], classes[s], percent) for s in sets
            ]
            assert set.intersection(
                *(set(keys[bounds >= overlap]) for keys, bounds in signatures)
            )


def test_signature_count_is_linear_in_set_size():
    tokens = mix64(np.arange(20_000, dtype=np.uint64))
    signatures, _ = prefix_signatures(len(tokens), tokens, np.full(len(tokens), 3), 80)
    assert len(tokens) // 5 < len(signatures) < 3 * len(tokens)


def test_finds_components_exceeding_per_task_edge_limit(table):
    rng = random.Random(6)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((node, 999) for node in range(200, 300)),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 480), rng.randrange(300, 480)) for _ in range(100)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows_equal(
        connected_components(table("a bigint, b bigint", edges), task_links=60),
        expected,
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(documents, monkeypatch):
    rng = random.Random(17)
    original_verify = jaccard_join._verified
    pair_counts = []
    base_text = generate_text(rng, 120)
    texts = [
        base_text,
        *(apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(1500)),
    ]

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rows = assign_doc_ids(rng, texts + [generate_text(rng, 9) for _ in range(3000)])
    assert (
        jaccard_components(documents(rows)).filter("component_size > 1000").count()
        > 1000
    )
    assert sum(pair_counts) < 2 * len(texts)
