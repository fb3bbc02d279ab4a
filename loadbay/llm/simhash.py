"""Near-duplicate detection using SimHash with bit-sliced fingerprint comparison.

Fingerprints are deduplicated first. When split into r + 2 parts, two fingerprints within Hamming
distance r match on at least two parts, so bucketing by every pair of parts misses no match. Buckets
too large for one task are split again by the same rule on their remaining bits. Within each bucket,
`bit_slices` finds the matching pairs and emits only a spanning forest of those edges.
"""

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.bit_slices import find_component_roots
from loadbay.llm.blocks import Batches, iter_blocks, with_columns
from loadbay.llm.corpus import ROW_KEY, checkpoint, keep_one_per_key, row_key, texts
from loadbay.operators.graphs import connected_components
from loadbay.operators.joins import skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_SEED = 42
BUCKET_LIMIT = 4096

_SHINGLE_BATCH_SIZE = 2**15
_FINGERPRINT_BATCH_SIZE = 2**17


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint`, `component_id`, `kept` and `row_key`.

    Rows within Hamming distance `max_distance` are grouped into connected components. A component's
    id is its minimum `doc_id` (null if all ids are null), and that row is flagged `kept`. Ties go
    to the lower text hash, and duplicate rows get the same flag. A text shorter than a shingle is
    treated as one shingle. Null texts and texts without words have fingerprint zero and are matched
    like any other. Long texts are not truncated. Other columns are ignored. Empty input produces
    empty output.
    """
    schema = f"doc_id long, {ROW_KEY}, fingerprint long"
    fingerprints_df = texts(documents, row_key()).mapInArrow(
        partial(_compute_fingerprints, shingle_words), schema
    )
    fingerprints_df = checkpoint(fingerprints_df)
    roots_df = fingerprint_components(fingerprints_df, max_distance, bucket_limit)
    components_df = checkpoint(
        skew_join(fingerprints_df, roots_df, ["fingerprint"], ["doc_id"]).withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_key")
    canonical_df = checkpoint(
        components_df.groupBy("root").agg(F.min(sort_key).alias("leader"))
    )
    return skew_join(components_df, canonical_df, ["root"], ["doc_id"]).selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "row_key = leader.row_key AS kept",
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all columns."""
    return keep_one_per_key(
        documents,
        find_near_duplicates(documents, shingle_words, max_distance).where("kept"),
    )


def fingerprint_components(
    df: DataFrame, max_distance: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Map each non-root `fingerprint` to its `root`, the minimum of its connected component."""
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    # A bucket with more distinct fingerprints than this has enough unmasked bits to split again.
    bucket_limit = max(bucket_limit, 2 ** (max_distance + 1))
    pending_df = df.selectExpr("fingerprint", "0L AS mask").distinct()
    masks = [0]
    edge_dfs = []
    while masks:
        bucketed_df = checkpoint(_assign_sub_buckets(pending_df, masks, max_distance))
        sizes_df = checkpoint(
            bucketed_df.groupBy("mask", "bits").count().where("count > 1")
        )
        members_df = skew_join(
            bucketed_df, sizes_df, ["mask", "bits"], ["fingerprint"], "inner"
        )
        within_limit = F.col("count") <= bucket_limit
        buckets = members_df.where(within_limit).groupBy("mask", "bits")
        buckets = buckets.agg(F.collect_list("fingerprint").alias("members")).select(
            "members"
        )
        edge_dfs.append(
            buckets.mapInArrow(
                partial(_find_edges, max_distance), "high long, low long"
            )
        )
        pending_df = members_df.where(~within_limit).select("fingerprint", "mask")
        masks = [
            row.mask
            for row in sizes_df.where(~within_limit).select("mask").distinct().collect()
        ]
    roots_df = connected_components(
        checkpoint(reduce(DataFrame.union, edge_dfs).distinct())
    )
    return roots_df.withColumnRenamed("node", "fingerprint")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the text's word shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in block["text"].to_pylist()
        ]
        yield with_columns(block, fingerprint=np.array(fingerprints, np.int64))


def _assign_sub_buckets(
    df: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each fingerprint into one row per refined mask, with `bits` as its bucket key."""
    map_entries = ", ".join(
        f"{mask}L, array({', '.join(f'{refined}L' for refined in _refine_mask(mask, max_distance))})"
        for mask in masks
    )
    bucketed_df = df.selectExpr(
        "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
    )
    bucketed_df = bucketed_df.distinct() if len(masks) > 1 else bucketed_df
    return bucketed_df.withColumn("bits", F.expr("fingerprint & mask"))


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split unmasked bits into `max_distance + 2` parts and add each pair to the signed mask."""
    free_bits = [
        value
        for value in (*(1 << bit for bit in range(63)), -(1 << 63))
        if not mask & value
    ]
    parts = [
        sum(free_bits[offset :: max_distance + 2]) for offset in range(max_distance + 2)
    ]
    return [mask + part_a + part_b for part_a, part_b in combinations(parts, 2)]


def _find_edges(max_distance: int, batches: Batches) -> Batches:
    for block in iter_blocks(
        batches, _FINGERPRINT_BATCH_SIZE, lambda b: pc.list_value_length(b[0])
    ):
        members = block[0].flatten().to_numpy()
        bucket_sizes = pc.list_value_length(block[0]).to_numpy()
        bucket_ends = np.repeat(bucket_sizes.cumsum(), bucket_sizes)
        roots = members[
            find_component_roots(members.view(np.uint64), bucket_ends, max_distance)
        ]
        high = np.maximum(members, roots)
        low = np.minimum(members, roots)
        yield pa.record_batch({"high": high[high > low], "low": low[high > low]})
