import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from loadbay.llm.bit_slices import to_bit_planes, find_hamming_matches
from loadbay.llm.queries import simhash_dedup
from loadbay.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicates,
)
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text


def brute_force_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints, radius):
    """Map each fingerprint to its connected component using all-pairs Hamming distances."""
    values = np.array(sorted(set(fingerprints)), np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return dict(zip(values.tolist(), labels.tolist()))


def brute_force(rows):
    fingerprints = [brute_force_fingerprint(text) for _, text, *_ in rows]
    groups = brute_force_groups(fingerprints, 2)
    min_doc_ids = {}
    for doc_id, value in sorted(
        (r[0], fp) for r, fp in zip(rows, fingerprints) if r[0] is not None
    ):
        min_doc_ids.setdefault(groups[value], doc_id)
    return Counter(
        (r[0], f"{fp:016x}", min_doc_ids.get(groups[fp]))
        for r, fp in zip(rows, fingerprints)
    )


def generate_clustered_fingerprints(radius):
    """Generate a dense cluster, a long chain, and pairs just inside and outside the radius."""
    rng = random.Random(radius)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(12):
        chain.append(flip_bits(chain[-1], radius))
    bases = [rng.getrandbits(64) for _ in range(200)]
    variants = [
        flip_bits(value, radius + index % 2) for index, value in enumerate(bases)
    ]
    return (
        [flip_bits(centre, rng.randint(2, 4)) for _ in range(600)]
        + chain
        + bases
        + variants
    )


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    actual = collect_multiset(
        simhash_dedup(spark, corpus_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == brute_force(corpus)


def test_edge_cases_and_long_documents_match_brute_force(documents):
    long_text = generate_text(1, 80_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text + " more"),
        (3, generate_text(2, 80_000)),
    ]
    result_rows = find_near_duplicates(documents(rows)).collect()
    actual = Counter(
        (r.doc_id, f"{r.fingerprint % 2**64:016x}", r.component_id) for r in result_rows
    )
    assert actual == brute_force(rows)
    assert [row.component_id for row in result_rows if row.doc_id == 2] == [1]


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 12), (3, 4096)])
def test_bucket_splitting_preserves_connected_components(spark, radius, bucket_limit):
    values = np.array(sorted(set(generate_clustered_fingerprints(radius))), np.uint64)
    df = spark.createDataFrame(zip(values.view(np.int64).tolist()), "fingerprint long")
    roots = dict(fingerprint_components(df, radius, bucket_limit).collect())
    groups = brute_force_groups(values.tolist(), radius)
    pairs = {
        (roots.get(v, v), groups[v % 2**64]) for v in values.view(np.int64).tolist()
    }
    assert len(pairs) == len({root for root, _ in pairs}) == len(set(groups.values()))


@pytest.mark.parametrize("radius", range(9))
def test_bit_sliced_counters_match_popcount(radius):
    values = np.array(generate_clustered_fingerprints(radius)[53:], np.uint64)
    query_indices, blocks = np.divmod(np.arange(len(values) * 15), 15)
    pairs, lanes = find_hamming_matches(
        to_bit_planes(values), values[query_indices], blocks, radius
    )
    expected = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    assert np.array_equal(
        np.column_stack([query_indices[pairs], blocks[pairs] * 64 + lanes]), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(
    documents,
):
    deduplicated_df = drop_near_duplicates(documents(EDGE_CASE_ROWS))
    assert not collect_multiset(deduplicated_df) - collect_multiset(
        documents(EDGE_CASE_ROWS)
    )
    expected_ids = [-5, 900, 904, 906, 907, 908, 908, None]
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_table(documents):
    assert find_near_duplicates(documents([])).collect() == []
