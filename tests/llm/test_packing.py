import random
from collections import Counter, defaultdict

import pytest

from loadbay.llm.bpe import count_tokens, decode_documents
from loadbay.llm.corpus import read_table
from loadbay.llm.packing import (
    LENGTHS,
    best_fit,
    build_padded_sequences,
    pack,
    pack_documents,
    pack_encoded,
    pack_texts,
    training_costs,
)
from loadbay.llm.queries import best_fit_packing
from loadbay.llm.tokenizer import ByteLevelBpe
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text


def brute_force(sizes, costs):
    """Compute a best-fit packing by scanning every open sequence for each piece."""
    capacities, used, placements = [], [], []
    for index, size in enumerate(sizes):
        candidates = [
            (c - u, n)
            for n, (c, u) in enumerate(zip(capacities, used))
            if c - u >= size
        ]
        if not candidates:
            remaining = sum(sizes[index:])
            capacities.append(
                min((costs[n] / min(n, remaining), n) for n in costs if n >= size)[1]
            )
            used.append(0)
        sequence_id = min(candidates)[1] if candidates else len(used) - 1
        placements.append((sequence_id, used[sequence_id]))
        used[sequence_id] += size
    return [
        (s, min(n for n in costs if n >= used[s]), offset) for s, offset in placements
    ]


def assert_valid_packing(placements, sizes):
    """Assert that each token is packed once, pieces are contiguous, and capacities are minimal."""
    expected, sequences = Counter(), defaultdict(list)
    for doc_id, total in sizes:
        total = max(total or 0, 0)
        expected.update(
            (doc_id, start, min(total - start, 8192))
            for start in range(0, total or 1, 8192)
        )
    assert (
        Counter((row.doc_id, row.first_token, row.n_tokens) for row in placements)
        == expected
    )
    for row in placements:
        assert (row.sequence_id is None) == (row.n_tokens == 0)
        sequences[row.sequence_id].append(row)
    sequences.pop(None, None)
    for pieces in sequences.values():
        used = 0
        for piece in sorted(pieces, key=lambda row: row.position):
            assert piece.position == used
            used += piece.n_tokens
        assert {piece.capacity for piece in pieces} == {
            min(n for n in LENGTHS if n >= used)
        }
    return Counter(pieces[0].capacity for pieces in sequences.values())


def test_sample_corpus_packs_into_multiple_lengths_with_high_utilisation(
    spark, corpus_dir
):
    sizes = count_tokens(read_table(spark, corpus_dir)).collect()
    length_counts = assert_valid_packing(
        best_fit_packing(spark, corpus_dir).collect(), sizes
    )
    assert len(length_counts) >= 3
    assert sum(total for _, total in sizes) > 0.99 * sum(length_counts.elements())


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = sorted(
        (rng.randint(1, 2 ** rng.randint(5, 13)) for _ in range(300)), reverse=True
    )
    assert best_fit(sizes, training_costs()) == brute_force(sizes, training_costs())


def test_best_fit_opens_cheapest_length_then_downsizes():
    # Length 10 is cheapest per token. The third sequence opens at 10 for the 8 remaining tokens.
    assert best_fit([7, 7, 4, 2, 2], {4: 6, 10: 10}) == [
        (0, 10, 0),
        (1, 10, 0),
        (2, 4, 0),
        (0, 10, 7),
        (1, 10, 7),
    ]


def test_duplicate_rows_are_balanced_across_pools_regardless_of_partitioning(spark):
    sizes = [(1, 300)] * 900 + [
        (None, 8192),
        (2, 8193),
        (3, None),
        (4, -1),
        (5, 0),
        (6, 50_000),
    ]
    sizes_df = spark.createDataFrame(sizes, "doc_id long, n_tokens long")
    placements = pack(sizes_df, pool_pieces=100).collect()
    assert_valid_packing(placements, sizes)
    assert (
        max(
            Counter(
                row.sequence_id >> 32 for row in placements if row.n_tokens
            ).values()
        )
        < 150
    )
    assert collect_multiset(pack(sizes_df.repartition(5), pool_pieces=100)) == Counter(
        map(tuple, placements)
    )


def test_padded_sequences_match_packing_plan(spark):
    rows = [(1, list(range(10, 20))), (2, [20, 21, 22]), (3, [])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    pieces_df = pack_encoded(encoded_df, costs={6: 6, 8: 8})
    sequences = (
        build_padded_sequences(pieces_df, pad_id=0).sort("sequence_id").collect()
    )
    assert [(row.ids, row.starts) for row in sequences] == [
        ([10, 11, 12, 13, 14, 15, 16, 17], [0]),
        ([20, 21, 22, 18, 19, 0], [0, 3]),
    ]


def test_preserves_tokens_for_null_and_duplicate_doc_ids(spark):
    rows = [
        (None, [1, 2]),
        (None, [3, 4]),
        (1, [5, 6]),
        (1, [7, 8]),
        (1, [7, 8]),
        (2, None),
    ]
    pieces = pack_encoded(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    ).collect()
    assert Counter((p.doc_id, *p.ids) for p in pieces) == Counter(
        (n, *(i or ())) for n, i in rows
    )


def test_edge_cases_and_long_texts(documents):
    input_df = documents([*EDGE_CASE_ROWS, (1, generate_text(1, 50_000))])
    assert_valid_packing(
        pack_documents(input_df).collect(), count_tokens(input_df).collect()
    )


def test_packed_edge_case_texts_round_trip(documents):
    decoded_df = decode_documents(pack_texts(documents(EDGE_CASE_ROWS)))
    assert collect_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    pieces_df = pack_texts(
        documents([(1, text := generate_text(1, 500))]), costs={64: 64}
    ).sort("first_token")
    token_ids = [token for piece in pieces_df.collect() for token in piece.ids]
    assert token_ids == ByteLevelBpe().encode(text.encode()).tolist()


def test_empty_table(documents):
    assert (
        pack_documents(documents([])).collect()
        == pack_texts(documents([])).collect()
        == []
    )
