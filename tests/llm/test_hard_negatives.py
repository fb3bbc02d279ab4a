import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.llm import l2ap
from loadbay.llm.corpus import read_table
from loadbay.llm.hard_negatives import MiningConfig, mine_hard_negatives
from loadbay.llm.queries import hard_negatives
from tests.llm.corpora import collect_multiset, by_sql


@pytest.fixture
def embeddings(spark):
    def create_df(rows):
        df = spark.createDataFrame(
            rows, "vec_id long, embedding array<double>, label int"
        )
        return df.withColumns(
            dict.fromkeys(("rank", "score", "row", "is_anchor"), F.lit("mine"))
        )

    return create_df


def brute_force(rows, every, config=MiningConfig()):
    def is_valid_row(vec_id, vector, label):
        is_valid_vector = vector is not None and all(
            x is not None and abs(256 * x) < 2**63 for x in vector
        )
        return is_valid_vector and None not in (vec_id, label)

    distinct = {(row[0], tuple(row[1]), row[2]) for row in rows if is_valid_row(*row)}
    vectors = [
        (n, [math.floor(256 * x) for x in vector], label)
        for n, vector, label in distinct
    ]
    expected = Counter()
    for anchor_id, anchor_vector, anchor_label in (
        row for row in vectors if row[0] % every == 0
    ):
        scores = [
            (sum(map(int.__mul__, anchor_vector, v)), n, label == anchor_label)
            for n, v, label in vectors
        ]
        scores = [entry for entry in scores if -(2**63) <= entry[0] < 2**63]
        scores.sort(key=lambda entry: (-entry[0], entry[1]))
        positives = [
            (score, n)
            for score, n, same_label in scores
            if same_label and n != anchor_id
        ]
        for pos_rank, (pos_score, pos_id) in enumerate(
            positives[: config.positives], 1
        ):
            window = range(
                config.min_percent * pos_score, config.max_percent * pos_score + 1
            )
            negatives = [
                (score, n)
                for score, n, same_label in scores
                if not same_label and 100 * score in window
            ]
            for neg_rank, (neg_score, neg_id) in enumerate(
                negatives[: config.negatives], 1
            ):
                expected[
                    anchor_id, pos_id, neg_rank, neg_id, pos_score, neg_score, pos_rank
                ] += 1
    return expected


def generate_random_rows(count, num_dimensions, num_labels):
    vectors = np.random.default_rng(count).normal(size=(count, num_dimensions)) / 4
    return [
        (n, vector, n // 3 % num_labels) for n, vector in enumerate(vectors.tolist())
    ]


def test_sample_embeddings_match_sql(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    actual = collect_multiset(
        hard_negatives(read_table(spark, sample_dir, "embeddings"))
    )
    assert len(actual) > 400 and actual == by_sql(
        "hard_negatives", sample_dir, "embeddings"
    )


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 7, 50, 120, block_components=1000)]
)
def test_duplicate_vectors_with_single_or_multiple_tiles(embeddings, mining):
    rows = generate_random_rows(400, 24, 4)
    rows += [(n, rows[0][1], n % 3) for n in range(400, 600)]
    result_df = mine_hard_negatives(embeddings(rows), F.col("vec_id") % 10 == 0, mining)
    assert collect_multiset(result_df) == brute_force(rows, 10, mining)


def test_edge_cases(embeddings):
    rows = generate_random_rows(30, 3, 2)
    rows += [
        rows[4],
        (4, [0.5, 0.5, 0.5], 1),
        (None, [1.0], 0),
        (40, None, 0),
        (41, [1.0], None),
    ]
    rows += [
        (42 + n, [0.1, x], 0) for n, x in enumerate([None, math.nan, -math.inf, 1e30])
    ]
    rows += [
        (50, [], 0),
        (51, [0.0, 0.0], 1),
        (52, [0.3], 1),
        (-53, [0.2] * 40, 0),
        (54, [1.0], 9),
    ]
    rows += [(60 + n, [3e6 + n / 256, 1.0], n % 2) for n in range(4)]
    rows += [(70 + n, [1e13 + n, -1.0], n % 2) for n in range(4)]
    assert collect_multiset(
        mine_hard_negatives(embeddings(rows), F.lit(True))
    ) == brute_force(rows, 1)


def test_empty_table_and_no_anchor(embeddings):
    assert mine_hard_negatives(embeddings([]), F.lit(True)).collect() == []
    assert (
        mine_hard_negatives(
            embeddings(generate_random_rows(9, 2, 2)), F.lit(None)
        ).collect()
        == []
    )


def test_prefix_index_prunes_dimensions_and_pairs_without_false_negatives():
    matrix = np.random.default_rng(1).integers(-50, 50, (2000, 64))
    anchors, rows = l2ap.reorder_dimensions(matrix[:20], matrix)
    scores = matrix[:20] @ matrix.T
    thresholds = 0.4 * scores.max(axis=1)
    allowed_mask = np.ones(scores.shape, bool)
    index = l2ap.PrefixIndex(anchors, thresholds, rows.longest)
    assert index.cuts.max() < 64
    assert len(index.candidates(rows, allowed_mask)[0]) < 0.05 * scores.size
    *pairs, actual_scores = index.join(rows, allowed_mask)
    assert np.array_equal(pairs, np.nonzero(scores >= thresholds[:, None]))
    assert np.array_equal(actual_scores, scores[tuple(pairs)])


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=20, max_size=20), min_size=2, max_size=30
    ),
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(-40, 40), st.integers(-40, 200)),
        max_size=4,
    ),
)
def test_top_k_per_window_matches_brute_force(vectors, bounds):
    matrix = np.array(vectors)
    windows = [l2ap.Window(*window) for window in bounds]
    expected = []
    for window_idx, (anchor, low, high) in enumerate(windows):
        scores = enumerate((matrix @ matrix[anchor]).tolist())
        hits = [
            (window_idx, row, score) for row, score in scores if low <= score <= high
        ]
        expected += sorted(hits, key=lambda hit: -hit[2])[:3]
    anchors, rows = l2ap.reorder_dimensions(matrix[:2], matrix)
    actual = l2ap.find_top_k_per_window(
        anchors, windows, rows, np.ones((2, len(matrix)), bool), 3
    )
    assert sorted(actual) == sorted(expected)
