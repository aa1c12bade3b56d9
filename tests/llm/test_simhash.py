import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hireloom.llm import gray_tree, simhash
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def compute_reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_component_labels(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def close(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints():
    """Return random fingerprints, a chain with steps near the Hamming distance threshold, and one large cluster."""
    rng = random.Random(0)

    def flip_random_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(200):
        fingerprints.append(flip_random_bits(fingerprints[-1], rng.randint(3, 5)))
    return sorted(
        {
            *fingerprints,
            *(flip_random_bits(fingerprints[5], rng.randint(1, 7)) for _ in range(400)),
        }
    )


@pytest.mark.parametrize("distance", [0, 4, 9])
def test_gray_tree_close_pairs_match_brute_force(distance):
    fingerprints = np.array(generate_clustered_fingerprints(), np.uint64)
    index_batches = gray_tree.find_close_pairs(fingerprints, fingerprints, distance)
    pairs = [
        pair
        for a, b in index_batches
        for pair in zip(fingerprints[a].tolist(), fingerprints[b].tolist(), strict=True)
    ]
    assert sorted(pairs) == close(generate_clustered_fingerprints(), distance)


@pytest.mark.parametrize(
    ("page_size", "usual_run"), [(10_000, 1024), (16, 1024), (100, -1)]
)
def test_edges_preserve_connected_components_across_pages_and_tables(
    spark, monkeypatch, page_size, usual_run
):
    monkeypatch.setattr(simhash, "_USUAL_RUN", usual_run)
    signed_fingerprints = (
        np.array(generate_clustered_fingerprints(), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [*signed_fingerprints, *signed_fingerprints, None], "bigint"
    ).toDF("fingerprint")
    edges = simhash.build_similarity_edges(
        fingerprints_df, page_size=page_size
    ).collect()
    assert compute_component_labels(
        signed_fingerprints, edges
    ) == compute_component_labels(signed_fingerprints, close(signed_fingerprints, 4))


def test_deduplication_matches_brute_force_on_edge_cases_and_near_duplicates(
    spark, large_plans
):
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + n, f"{generate_text(50 + n % 3, 400)} {generate_text(n, 2).upper()}")
            for n in range(30)
        ),
    ]
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    component_labels = compute_component_labels(
        fingerprints, close(set(fingerprints), 4)
    )
    min_id_by_component = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        min_id_by_component.setdefault(component_labels[fingerprint], doc_id)
    docs_df = documents(
        spark,
        rows,
        clashing=["fingerprint", "component_key", "row", "text_hash", "node"],
    )
    actual = simhash.find_near_duplicates(docs_df).collect()
    assert_same_rows(
        ((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual),
        (
            (doc_id, fingerprint, min_id_by_component[component_labels[fingerprint]])
            for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
        ),
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "row").collect(),
        ((doc_id, "extra") for doc_id in min_id_by_component.values()),
    )
    assert len(min_id_by_component) < len(set(fingerprints))


def test_handles_empty_input(spark):
    assert values(simhash.drop_near_duplicates(documents(spark, []))) == []
