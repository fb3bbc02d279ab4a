"""BPE encoding and decoding, with content shared between documents encoded only once.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same
chunks regardless of its position. Counting chunk digests identifies the chunks that occur in
multiple blocks of documents. Each shared chunk is encoded by a single owner block, and every block
encodes its remaining distinct chunks locally. The token ids are then concatenated. Chunk boundaries
usually fall inside a word, so a window around each boundary is re-encoded, extending in both
directions until the result is guaranteed to match encoding the whole text.

Texts are shuffled as whole compressed blocks, so the cost per byte is independent of corpus size.
Shared token ids are looked up by digest, so a task retry that produces different blocks reduces
reuse but does not affect correctness.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.blocks import (
    Batches,
    iter_blocks,
    iter_records,
    to_batch,
    with_columns,
)
from loadbay.llm.corpus import (
    checkpoint,
    shard_count,
    broadcast_object,
    estimate_text_bytes,
    texts,
)
from loadbay.llm.tokenizer import ByteLevelBpe
from loadbay.operators.joins import skew_join

CHUNK_BYTES = 1024
PARTITION_BYTES = 16 * 2**20

_SHUFFLED_BLOCK_BYTES = 2**19
_DIGEST_BYTES = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_WINDOW_BYTES = 16
_TOKEN_BATCH_SIZE = 2**20


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    decode_again: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching `tokenizers` run on the whole text.

    No special tokens, truncation or padding are applied. `chunk_bytes` is the average chunk size.
    If `decode_again` is set, the ids are also decoded into a `text` column in the same task. Null
    or empty texts produce no tokens. Null document ids and duplicate rows are processed normally.
    Other columns are ignored, and empty input produces empty output.
    """
    texts_df = texts(documents)
    tokenizer = broadcast_object(documents, ByteLevelBpe(tokenizer_path))
    n_partitions = shard_count(texts_df, estimate_text_bytes(texts_df), PARTITION_BYTES)
    blocks_df = texts_df.mapInArrow(_serialise_blocks, "block long, packed binary")

    def join_to_blocks(entries_df: DataFrame, entry: Column, how: str) -> DataFrame:
        """Join each block to its collected entries, of which there is at most one per chunk."""
        grouped_df = (
            entries_df.repartition(n_partitions, "block")
            .groupBy("block")
            .agg(F.collect_list(entry))
        )
        return blocks_df.repartition(n_partitions, "block").join(
            grouped_df.hint("merge"), "block", how
        )

    digests_df = texts_df.mapInArrow(
        partial(_list_chunk_digests, chunk_bytes), "block long, digest binary"
    )
    digests_df = checkpoint(digests_df)
    owners_df = join_to_blocks(
        _assign_shared_chunk_owners(digests_df), F.col("digest"), "inner"
    )
    encode_shared = partial(_encode_shared_chunks, tokenizer, chunk_bytes)
    shared_tokens_df = checkpoint(
        owners_df.mapInArrow(encode_shared, "digest binary, ids binary")
    )
    block_tokens_df = skew_join(
        digests_df, shared_tokens_df, ["digest"], ["block"], "inner"
    )
    return join_to_blocks(
        block_tokens_df, F.struct("digest", "ids"), "left"
    ).mapInArrow(
        partial(_assemble_documents, tokenizer, chunk_bytes, decode_again),
        "doc_id long, ids array<int>" + (", text string" if decode_again else ""),
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `ids`, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    tokenizer = broadcast_object(encoded_df, ByteLevelBpe(tokenizer_path))

    def decode(batches: Batches) -> Batches:
        for block in iter_blocks(
            batches, _TOKEN_BATCH_SIZE, lambda b: pc.list_value_length(b["ids"])
        ):
            yield with_columns(
                block.select(["doc_id"]), text=tokenizer.value.decode(block["ids"])
            )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return tokens_df.mapInArrow(decode, "doc_id long, text string")


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's `doc_id` and token count (`n_tokens`), without a shuffle."""
    tokenizer = broadcast_object(documents, ByteLevelBpe(tokenizer_path))

    def count(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            token_counts = [
                len(tokenizer.value.encode(text)) for text in block["text"].to_pylist()
            ]
            yield with_columns(block, n_tokens=np.array(token_counts, np.int64))

    return texts(documents).mapInArrow(count, "doc_id long, n_tokens long")


def encode_to_bytes(documents: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, packed as bytes of the tokenizer's `id_type`.

    This avoids a shuffle and suits corpora with little duplicate content left to reuse.
    """
    broadcast_tokenizer = broadcast_object(documents, tokenizer)

    def encode(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            encoded = map(broadcast_tokenizer.value.encode, block["text"].to_pylist())
            yield with_columns(
                block, ids=pa.array([ids.tobytes() for ids in encoded], pa.binary())
            )

    return texts(documents).mapInArrow(encode, "doc_id long, ids binary")


def chunk_by_content(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[bytes]:
    """Split at UTF-8 character boundaries where the 16-byte rolling hash is below a threshold."""
    if len(text) <= _HASH_WINDOW_BYTES:
        return [text]
    hashes = (
        np.ndarray(len(text) - 4, "<u4", text, strides=1) + _HASH_MULTIPLIER
    ) * _HASH_MULTIPLIER
    for width in (4, 8):
        hashes = hashes[:-width] * _HASH_MULTIPLIER + (
            hashes[width:] ^ hashes[width:] >> np.uint32(15)
        )
    candidates = (
        np.flatnonzero(hashes < (2**32 - 1) // chunk_bytes) + _HASH_WINDOW_BYTES
    )
    boundaries = [
        offset for offset in candidates.tolist() if text[offset] & 0xC0 != 0x80
    ]
    return [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]


def merge_chunk_tokens(tokenizer: ByteLevelBpe, chunks: list[np.ndarray]) -> np.ndarray:
    """Merge per-chunk token ids into the token ids of the whole text.

    The window around each chunk boundary expands, across other boundaries if necessary, until both
    ends are guaranteed token breaks. Only these windows are re-encoded, since the ids outside them
    are already correct.
    """
    if len(chunks) == 1:
        return chunks[0]
    ids = np.concatenate(chunks)
    boundaries = np.cumsum([len(chunk) for chunk in chunks[:-1]])
    breaks = tokenizer.sure_breaks(ids)
    end_idx = np.searchsorted(breaks, boundaries)
    end_idx = end_idx[breaks[end_idx] != boundaries]
    parts, prev_end = [], 0
    for start, end in dict(
        zip(breaks[end_idx - 1].tolist(), breaks[end_idx].tolist())
    ).items():
        window_text = b"".join(
            [tokenizer.token_bytes[token] for token in ids[start:end].tolist()]
        )
        parts += [ids[prev_end:start], tokenizer.encode(window_text)]
        prev_end = end
    return np.concatenate([*parts, ids[prev_end:]])


def _assign_shared_chunk_owners(digests_df: DataFrame) -> DataFrame:
    """For each `digest` found in multiple blocks, pick one `block` by hash to encode it."""
    owner = F.min_by("block", F.xxhash64("digest", "block")).alias("block")
    counts_df = digests_df.groupBy("digest").agg(owner, F.count("*").alias("n_blocks"))
    return counts_df.where("n_blocks > 1").drop("n_blocks")


def _digest(chunk: bytes) -> bytes:
    return hashlib.sha256(chunk).digest()[:_DIGEST_BYTES]


def _numbered_blocks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    return enumerate(
        iter_blocks(batches, _SHUFFLED_BLOCK_BYTES),
        TaskContext.get().partitionId() << 32,
    )


def _chunk_block(
    block: pa.RecordBatch, chunk_bytes: int
) -> tuple[list[list[bytes]], dict]:
    """Return each document's chunk digests, and the block's distinct chunks keyed by digest."""
    doc_digests, chunks_by_digest = [], {}
    for text in block["text"].to_pylist():
        chunks = chunk_by_content(text, chunk_bytes)
        doc_digests.append([_digest(chunk) for chunk in chunks])
        chunks_by_digest.update(zip(doc_digests[-1], chunks))
    return doc_digests, chunks_by_digest


def _list_chunk_digests(chunk_bytes: int, batches: Batches) -> Batches:
    for block_id, block in _numbered_blocks(batches):
        _, chunks_by_digest = _chunk_block(block, chunk_bytes)
        yield pa.record_batch(
            {
                "block": np.full(len(chunks_by_digest), block_id),
                "digest": list(chunks_by_digest),
            }
        )


def _serialise_blocks(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for block_id, block in _numbered_blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield pa.record_batch(
            {"block": [block_id], "packed": [sink.getvalue().to_pybytes()]}
        )


def _deserialise_block(packed: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed, options=options).read_next_batch()


def _encode_shared_chunks(
    tokenizer: Broadcast, chunk_bytes: int, batches: Batches
) -> Batches:
    schema = pa.schema({"digest": "binary", "ids": "binary"})
    for _, packed, owned_digests in iter_records(batches):
        _, chunks_by_digest = _chunk_block(_deserialise_block(packed), chunk_bytes)
        digests = [digest for digest in owned_digests if digest in chunks_by_digest]
        yield to_batch(
            [
                (d, tokenizer.value.encode(chunks_by_digest[d]).tobytes())
                for d in digests
            ],
            schema,
        )


def _assemble_documents(
    shared: Broadcast, chunk_bytes: int, decode_again: bool, batches: Batches
) -> Batches:
    tokenizer: ByteLevelBpe = shared.value
    for _, packed, shared_chunks in iter_records(batches):
        block = _deserialise_block(packed)
        doc_digests, chunks_by_digest = _chunk_block(block, chunk_bytes)
        token_cache = {
            s["digest"]: np.frombuffer(s["ids"], tokenizer.id_type)
            for s in shared_chunks or ()
        }
        token_cache |= {
            d: tokenizer.encode(chunk)
            for d, chunk in chunks_by_digest.items()
            if d not in token_cache
        }
        encoded = [
            merge_chunk_tokens(tokenizer, [token_cache[d] for d in digests])
            for digests in doc_digests
        ]
        offsets = np.cumsum([0, *map(len, encoded)])
        ids = pa.ListArray.from_arrays(
            offsets, np.concatenate(encoded).astype(np.int32)
        )
        decoded = {"text": tokenizer.decode(ids)} if decode_again else {}
        yield with_columns(block, ids=ids, **decoded)
