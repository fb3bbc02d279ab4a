"""Aggregate counts keyed by 64-bit hash into one sorted array per hash range (shard).

Each corpus block has a sorted array of distinct hashes and parallel count columns. These are split
at shard boundaries into rows of list columns. Spark groups the rows by shard, sums the counts and
returns to each block the totals for its own hashes. A hash is sent to its shard only once per
block, regardless of its frequency, so there are no hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.llm.blocks import group_into_lists, to_single_row_list, sparse_batch

# An n-gram's own count, followed by statistics for the longer n-grams that have it as context:
# their total count, and how many have a count of one, two, or more than two.
COUNT_COLUMNS = ("count", "total", "once", "twice", "more")

_INT64_LIST = pa.list_(pa.int64())

# Rows are keyed by `shard` (hash range) and `block`. A row with a null block is the shard summary:
# its count statistics (`tally`) and, if retained, its sorted array. For each hash, `owns` is true
# in exactly one of the blocks that contain it.
HASH_ARRAY_SCHEMA = pa.schema(
    {"shard": "int64", "block": "int64", "keys": _INT64_LIST}
    | dict.fromkeys(COUNT_COLUMNS, _INT64_LIST)
    | {"owns": pa.list_(pa.bool_()), "tally": _INT64_LIST}
)

Columns = dict[str, np.ndarray]


def shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each hash."""
    return ((keys >> 32) + 2**31) * num_shards >> 32


def by_shard(
    block: int, sorted_keys: np.ndarray, num_shards: int, **columns
) -> pa.RecordBatch:
    """Split a block's columns into one row for each shard in which it has keys."""
    shard_ids = shard_of(sorted_keys, num_shards)
    starts, list_columns = group_into_lists(shard_ids, **columns)
    return sparse_batch(
        HASH_ARRAY_SCHEMA,
        len(starts),
        shard=shard_ids[starts],
        block=block,
        **list_columns
    )


def concat_list_columns(table: pa.Table, sort_column: str) -> Columns:
    """Sort by `sort_column` and flatten each list column, skipping columns that contain nulls."""
    table = table.sort_by(sort_column)
    non_null_columns = (
        name for name in ("keys", *COUNT_COLUMNS, "owns") if table[name].null_count == 0
    )
    return {
        n: table[n].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for n in non_null_columns
    }


def add_up(
    asked: pa.Table, counted: pa.Table, keep_array: bool
) -> Iterator[pa.RecordBatch]:
    """Sum one shard's counts by key, yielding its summary row and then each block's totals.

    `asked` contains each block's keys, and `counted` the corresponding counts.
    """
    keys, first_indices, inverse = np.unique(
        concat_list_columns(asked, "block")["keys"], True, True
    )
    sums = {
        n: np.bincount(inverse, c).astype(np.int64)
        for n, c in concat_list_columns(counted, "block").items()
    }
    count_stats = np.append(
        np.bincount(np.minimum(sums["count"], 5), minlength=6), sums["count"].sum()
    )
    summary = {"tally": count_stats[1:]} | (sums | {"keys": keys} if keep_array else {})
    shard = asked["shard"][0].as_py()
    yield sparse_batch(
        HASH_ARRAY_SCHEMA,
        1,
        shard=shard,
        **{name: to_single_row_list(a) for name, a in summary.items()}
    )
    is_owner = np.zeros(len(inverse), bool)
    is_owner[first_indices] = True
    yield _build_lookup_results(
        asked,
        {name: column[inverse] for name, column in sums.items()} | {"owns": is_owner},
    )


def look_up(asked: pa.Table, kept: pa.Table) -> Iterator[pa.RecordBatch]:
    """Binary-search a shard's stored array for each block's keys. Missing keys get zero counts."""
    query_keys = concat_list_columns(asked, "block")["keys"]
    stored = concat_list_columns(kept, "shard")
    indices = np.searchsorted(stored["keys"], query_keys)
    indices[np.append(stored["keys"], 0)[indices] != query_keys] = len(stored["keys"])
    yield _build_lookup_results(
        asked,
        {n: np.append(stored[n], 0)[indices] for n in COUNT_COLUMNS if n in stored},
    )


def _build_lookup_results(asked: pa.Table, columns: Columns) -> pa.RecordBatch:
    asked = asked.sort_by("block")
    offsets = np.append(0, pc.list_value_length(asked["keys"]).to_numpy()).cumsum()
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in columns.items()
    }
    id_columns = {name: asked[name].to_numpy() for name in ("shard", "block")}
    return sparse_batch(HASH_ARRAY_SCHEMA, len(asked), **id_columns, **list_columns)
