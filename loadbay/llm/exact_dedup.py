"""Exact deduplication, using Patricia tries to pick a canonical document for each distinct text.

Texts are partitioned by length and content hash to co-locate duplicates, then compared byte for
byte. Each block is deduplicated before the shuffle, so even a heavily duplicated text is shuffled
only once per block. A trie that exceeds its memory budget spills whole subtrees to the shared
checkpoint directory, and the spilled texts are repartitioned into further tries.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.blocks import (
    Batches,
    iter_blocks,
    iter_records,
    to_batch,
    with_columns,
)
from loadbay.llm.corpus import (
    ROW_KEY,
    checkpoint,
    keep_one_per_key,
    row_key,
    shard_count,
    estimate_text_bytes,
    texts,
)
from loadbay.llm.radix_trie import RadixTrie
from loadbay.operators.joins import skew_join

TRIE_BYTES = 128 * 2**20

_BLANKS_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPACES = re.compile(b"  +")

_TERMINAL_DDL = "text binary, keep_id long, group_size long, text_sha256 string"
_TERMINAL_SCHEMA = pa.schema(
    {
        "text": "binary",
        "keep_id": "int64",
        "group_size": "int64",
        "text_sha256": "string",
    }
)


def exact_copies(documents: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    The output columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key`.

    Texts are compared and hashed after collapsing each run of ASCII whitespace to one space. Null
    and empty texts form one group. The smallest `doc_id` in each group is kept, with nulls last.
    Duplicate rows all count towards `group_size`, and rows tied for the smallest ID are all marked
    `kept`. A text larger than `trie_bytes` is still inserted in full. Other columns are ignored,
    and empty input produces empty output.
    """
    rows = texts(documents, row_key())
    duplicate_groups = _find_duplicate_groups(rows.select("text", "doc_id"), trie_bytes)
    digests = checkpoint(
        rows.mapInArrow(_compute_digests, f"doc_id long, {ROW_KEY}, text_sha256 string")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return skew_join(digests, duplicate_groups, ["text_sha256"], ["doc_id"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """Keep exactly one row per `exact_copies` group, even on ties, preserving all columns."""
    canonical = exact_copies(documents).where("kept")
    return keep_one_per_key(
        documents,
        canonical.groupBy("text_sha256").agg(F.min("row_key").alias("row_key")),
    )


def _find_duplicate_groups(rows: DataFrame, trie_bytes: int) -> DataFrame:
    """Return the digest, canonical ID and size of each group with two or more rows."""
    pending = rows.mapInArrow(_deduplicate_within_blocks, _TERMINAL_DDL)
    pending_bytes = estimate_text_bytes(rows)
    resolved_groups = []
    for attempt in count():
        num_partitions = shard_count(rows, pending_bytes, max(trie_bytes // 2, 1))
        partitioned = pending.repartition(
            num_partitions, F.length("text"), F.xxhash64(F.lit(attempt), "text")
        )
        terminals = checkpoint(
            partitioned.mapInArrow(
                partial(_deduplicate_partition, trie_bytes), _TERMINAL_DDL
            )
        )
        resolved_groups.append(terminals.where("text IS NULL").drop("text"))
        pending = terminals.where("text IS NOT NULL")
        pending_bytes = pending.agg(F.sum(F.length("text"))).first()[0]
        if pending_bytes is None:
            return reduce(DataFrame.union, resolved_groups)


def _normalise_whitespace(text: bytes) -> bytes:
    return _SPACES.sub(b" ", text.translate(_BLANKS_TO_SPACES))


def _compute_digests(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        digests = [
            hashlib.sha256(_normalise_whitespace(t)).hexdigest()
            for t in block["text"].to_pylist()
        ]
        yield with_columns(block, text_sha256=pa.array(digests))


def _deduplicate_within_blocks(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        trie = RadixTrie()
        for text, doc_id in iter_records([block]):
            trie.insert(_normalise_whitespace(text), doc_id, 1)
        yield to_batch(
            [(*terminal, None) for terminal in trie.terminals()], _TERMINAL_SCHEMA
        )


def _deduplicate_partition(trie_bytes: int, batches: Batches) -> Batches:
    """Deduplicate a partition, yielding spilled rows with text and duplicate groups with digests."""

    def iter_output_rows() -> Iterator[tuple]:
        trie = RadixTrie()
        for text, keep_id, group_size, _ in iter_records(batches):
            if not trie.insert(text, keep_id, group_size):
                yield text, keep_id, group_size, None
            while trie.weight > trie_bytes and (spilled := trie.spill()):
                yield from ((*terminal, None) for terminal in spilled)
        for text, keep_id, group_size in trie.terminals():
            if group_size > 1:
                yield None, keep_id, group_size, hashlib.sha256(text).hexdigest()

    rows = iter_output_rows()
    while chunk := list(islice(rows, 256)):
        yield to_batch(chunk, _TERMINAL_SCHEMA)
