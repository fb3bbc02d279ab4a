"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor and scores just below a positive. Positives
and negatives are both found by a top-k search within a score window. Anchors and candidates are
hash-partitioned into blocks of bounded size, regardless of label skew or duplicate vectors. Each
pair of blocks forms a tile that `l2ap` searches, and Spark merges the per-tile top-k results for
each window. The result is exact.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.llm import l2ap
from loadbay.llm.blocks import to_batch
from loadbay.llm.corpus import checkpoint
from loadbay.operators.grouping import aggregate_by_key

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_PAIR_BATCH_SIZE = 2**21
_TARGET_ROWS_PER_TASK = 500
_MAX_TASKS = 2**16

# Search large-norm vectors separately so they do not loosen the bounds or slow the arithmetic.
_NORM_THRESHOLD = 2**26

_SEARCH_RESULT_SCHEMA = pa.schema(
    {"asker": "int64", "window": "int32", "vec_id": "int64", "score": "int64"}
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for the number of positives and negatives, scoring and block size.

    Each component x is quantised to floor(`scale` * x), and scores are inner products of the
    quantised vectors. A negative must score from `min_percent` to `max_percent` percent of its
    positive's score.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256
    block_components: int = 2**21


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Find each anchor's positives and hard negatives in rows of `vec_id`, `embedding` and `label`.

    Positives are the top-scoring rows with the anchor's label and a different ID. Each positive's
    negatives are the top-scoring rows with other labels in its score window, which is empty if the
    positive scores below zero. Ties go to the smaller ID. The output columns are `anchor_id`,
    `positive_id`, `rank` (1-based), `negative_id`, `positive_score`, `negative_score` and
    `positive_rank`.

    Rows are excluded if their ID, label or vector is null, or if a component is null, non-finite or
    overflows 64 bits. Pairs whose score overflows are also excluded. Shorter vectors are
    zero-padded. Duplicate rows count once, while distinct rows that share an ID count separately.
    Other columns are ignored, and empty input produces empty output.
    """
    rows = checkpoint(_quantise_embeddings(embeddings, is_anchor, config.scale))
    anchors = rows.where("is_anchor")
    search = partial(_search, rows, _blocks(rows, config))

    unbounded_windows = F.expr(f"array(struct({_LOWEST}L AS low, {_HIGHEST}L AS high))")
    positives = checkpoint(
        search(anchors.withColumn("windows", unbounded_windows), True, config.positives)
    )
    anchors_with_windows = anchors.join(
        _build_score_windows(positives, config).hint("merge"), "row"
    )
    negatives = search(checkpoint(anchors_with_windows), False, config.negatives)

    pairs = positives.join(
        anchors.selectExpr("row AS asker", "vec_id AS anchor_id"), "asker"
    )
    pairs = pairs.selectExpr(
        "asker",
        "rank AS window",
        "anchor_id",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return negatives.join(pairs, ["asker", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
        "window AS positive_rank",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the distinct valid rows, each with a quantised `vector` and a unique `row` ID."""
    typed = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        F.col("embedding").cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    is_in_range = f"forall(embedding, x -> abs({scale} * x) < pow(2, 63))"
    valid = typed.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_in_range}")
    return valid.distinct().selectExpr(
        "* EXCEPT (embedding)",
        f"transform(embedding, x -> floor({scale} * x)) AS vector",
        "monotonically_increasing_id() AS row",
    )


def _blocks(rows: DataFrame, config: MiningConfig) -> tuple[int, int]:
    """Return the number of anchor blocks and the number of candidate blocks."""
    num_anchors, num_rows, num_dims = rows.selectExpr(
        "count_if(is_anchor)", "count(*)", "greatest(max(size(vector)), 16)"
    ).first()
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        num_rows // _TARGET_ROWS_PER_TASK,
    )
    min_blocks = [
        math.ceil(count * num_dims / config.block_components)
        for count in (num_anchors, num_rows)
    ]
    return max(min_blocks[0], 1), max(min_blocks[1], parallelism, 1)


def _build_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Build the score `windows` for each anchor `row`, one per positive, in rank order."""

    def build_bound_expr(rounding_func: str, percent: int) -> str:
        exact_bound = f"{rounding_func}(CAST(score AS DECIMAL(19)) * {percent} / 100)"
        return f"bigint(greatest(least({exact_bound}, {_HIGHEST}), {_LOWEST}))"

    low = build_bound_expr("ceil", config.min_percent)
    high = build_bound_expr("floor", config.max_percent)
    bounds = f"struct({low} AS low, {high} AS high) AS bounds"
    sorted_bounds = f"sort_array(collect_list(struct(rank, {bounds})))"
    by_anchor = positives.withColumnRenamed("asker", "row")
    return aggregate_by_key(by_anchor, ["row"], f"{sorted_bounds}.bounds AS windows")


def _search(
    rows: DataFrame,
    blocks: tuple[int, int],
    askers: DataFrame,
    same_label: bool,
    size: int,
) -> DataFrame:
    """Find the top `size` matches for each query (`asker`) and 1-based score `window`.

    Each match has a `vec_id`, `score` and `rank`.
    """
    query_blocks, candidate_blocks = blocks

    def assign_tiles(
        df: DataFrame,
        num_blocks: int,
        stride: int,
        num_replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_tile = (
            F.pmod(F.xxhash64("vec_id", "label", "vector"), F.lit(num_blocks)) * stride
        )
        tile_ids = F.sequence(
            first_tile,
            first_tile + (num_replicas - 1) * replica_stride,
            F.lit(replica_stride),
        )
        return df.drop("is_anchor").withColumn("tile", F.explode(tile_ids))

    sides = assign_tiles(
        askers, query_blocks, candidate_blocks, candidate_blocks, 1
    ), assign_tiles(rows, candidate_blocks, 1, query_blocks, candidate_blocks)
    matches = (
        DataFrame.unionByName(*sides, allowMissingColumns=True)
        .repartitionByRange(min(query_blocks * candidate_blocks, _MAX_TASKS), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, same_label, size),
            from_arrow_schema(_SEARCH_RESULT_SCHEMA),
        )
    )
    rank_window = Window.partitionBy("asker", "window").orderBy(
        F.desc("score"), "vec_id"
    )
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= size
    )


def _search_tile(tile: pa.Table, same_label: bool, size: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    vec_ids = tile["vec_id"].to_numpy()
    row_ids = tile["row"].to_numpy()
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    matrix = _pad_vectors(tile["vector"].combine_chunks())
    is_query = tile["windows"].is_valid().to_numpy()
    has_large_norm = np.linalg.norm(matrix, axis=1) >= _NORM_THRESHOLD

    def split_by_norm(mask: np.ndarray) -> list[np.ndarray]:
        return [
            np.flatnonzero(group)
            for group in (mask & has_large_norm, mask & ~has_large_norm)
            if group.any()
        ]

    result_batches = []
    for query_idx, candidate_idx in product(
        split_by_norm(is_query), split_by_norm(~is_query)
    ):
        anchors, candidates = l2ap.reorder_dimensions(
            matrix[query_idx], matrix[candidate_idx]
        )
        batch_size = math.ceil(_PAIR_BATCH_SIZE / len(candidate_idx))
        for batch_slice in (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        ):
            batch_idx = query_idx[batch_slice]
            labels_match = labels[batch_idx, None] == labels[candidate_idx]
            allowed = (
                labels_match & (vec_ids[batch_idx, None] != vec_ids[candidate_idx])
                if same_label
                else ~labels_match
            )
            window_keys, windows = [], []
            for i, query_windows in enumerate(
                tile["windows"].take(batch_idx).to_pylist()
            ):
                window_keys += [
                    (row_ids[batch_idx[i]], rank + 1)
                    for rank in range(len(query_windows))
                ]
                windows += [l2ap.Window(i, **bounds) for bounds in query_windows]
            top_k = l2ap.find_top_k_per_window(
                anchors.take(batch_slice), windows, candidates, allowed, size
            )
            matches = [
                (*window_keys[window], vec_ids[candidate_idx[row]], score)
                for window, row, score in top_k
            ]
            result_batches.append(to_batch(matches, _SEARCH_RESULT_SCHEMA))
    return pa.Table.from_batches(result_batches, _SEARCH_RESULT_SCHEMA)


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
