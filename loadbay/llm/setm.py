"""Frequent phrase mining with the set-oriented SETM algorithm (Houtsma and Swami, 1995).

Occurrences of phrases of a given length form a relation, sorted by position and stored in the
checkpoint directory. Each pass groups and counts the relation, then semi-joins it with the frequent
groups. The result is merge-joined with itself on adjacent positions to produce the next relation,
since an n-gram can be frequent only if both of its (n-1)-grams are. As in the paper, unigrams are
counted but not pruned, because that would remove very little from a large corpus.

Relations are stored in columnar form per text block and language. One row holds the occurrences:
delta-encoded positions in `steps` and group ids in `groups`. Positions count words and skip a value
after each segment, so two positions are adjacent only when the words are consecutive in the same
segment. Additional rows, one per hash shard, hold the groups' `phrases` and `counts`. Each phrase
is therefore shuffled to its shard once per block, regardless of its frequency.
"""

import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.llm.blocks import (
    BLOCK_BYTES,
    Batches,
    iter_array_rows,
    group_into_lists,
    numbered_blocks,
    to_single_row_list,
    sparse_batch,
)
from loadbay.llm.corpus import (
    CheckpointStore,
    checkpoint,
    language_column,
    shard_count,
    estimate_text_bytes,
    texts,
)
from loadbay.operators.grouping import aggregate_by_key

# Characters that end a segment, and characters that only separate words.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"

_NUMBERS = pa.list_(pa.int32())
_TEXTS = pa.list_(pa.string())
_RELATION_SCHEMA = pa.schema(
    {
        "n_words": "int32",
        "block": "int64",
        "lang": "string",
        "steps": _NUMBERS,
        "groups": _NUMBERS,
    }
    | {"shard": "int64", "first_group": "int32", "phrases": _TEXTS, "counts": _NUMBERS}
)

# Each row holds either a frequent phrase and its count, or a subset of a block's frequent groups.
_FREQUENT_PHRASE_SCHEMA = pa.schema(
    {"lang": "string", "phrase": "string", "count": "int64"}
    | {"block": "int64", "groups": _NUMBERS, "phrases": _TEXTS}
)


def frequent_phrases(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    block_bytes: int = 2 * BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return frequent phrases (`lang`, `phrase`, `count`, `n_words`) and word totals (`lang`, `n`).

    ASCII letters are lowercased. Phrases never cross segment boundaries, and overlapping
    occurrences are counted. A null or missing `lang` is treated as "und".
    """
    texts_df = texts(documents, language_column(documents))
    store = CheckpointStore(documents.sparkSession)
    shards = shard_count(texts_df, estimate_text_bytes(texts_df), block_bytes)
    schema = from_arrow_schema(_RELATION_SCHEMA)
    tokenise = partial(_emit_unigrams_and_bigrams, shards, block_bytes)
    relation_df = store.put(
        texts_df.select("lang", "text").mapInArrow(tokenise, schema)
    )
    word_count_expr = "sum(aggregate(counts, 0L, (total, count) -> total + count)) AS n"
    totals_df = checkpoint(
        aggregate_by_key(relation_df.where("n_words = 1"), ["lang"], word_count_expr)
    )
    frequent_dfs = []

    for length in range(1, max_words + 1):
        groups_df = relation_df.where(f"n_words = {length} AND shard IS NOT NULL").drop(
            "steps", "groups"
        )
        counts_df = store.put(
            _count_frequent_phrases(
                groups_df, min_count, should_extend := 1 < length < max_words
            )
        )
        phrases_df = counts_df.where("phrase IS NOT NULL").select(
            "lang", "phrase", "count"
        )
        frequent_dfs.append(phrases_df.withColumn("n_words", F.lit(length)))
        if phrases_df.isEmpty():
            break
        if should_extend:
            previous_df = relation_df
            relation_df = store.put(_extend_phrases(relation_df, counts_df, shards))
            store.drop(previous_df)
    store.drop(relation_df)
    return reduce(DataFrame.union, frequent_dfs), totals_df


def _count_frequent_phrases(
    groups_df: DataFrame, min_count: int, emit_block_groups: bool
) -> DataFrame:
    return groups_df.groupBy("shard").applyInArrow(
        lambda shard: pa.Table.from_batches(
            _count_shard(shard, min_count, emit_block_groups)
        ),
        from_arrow_schema(_FREQUENT_PHRASE_SCHEMA),
    )


def _extend_phrases(
    relation_df: DataFrame, counts_df: DataFrame, shards: int
) -> DataFrame:
    occurrences_df = relation_df.where("shard IS NULL").select(
        "n_words", "block", "lang", "steps", "groups"
    )
    frequent_df = counts_df.where("block IS NOT NULL").select(
        "block", "lang", "groups", "phrases"
    )

    def extend(occurrences: pa.Table, frequent: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _extend_block(occurrences, frequent, shards), _RELATION_SCHEMA
        )

    by_block = occurrences_df.groupBy("block").cogroup(frequent_df.groupBy("block"))
    return by_block.applyInArrow(extend, from_arrow_schema(_RELATION_SCHEMA))


def _emit_unigrams_and_bigrams(
    shards: int, block_bytes: int, batches: Batches
) -> Batches:
    for block_id, block in numbered_blocks(batches, block_bytes):
        by_lang = (
            pa.table(block)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, lang_texts in iter_array_rows(
            by_lang.select(["lang", "text_list"]).to_batches()
        ):
            positions, words = _extract_word_occurrences(lang_texts.to_pylist())
            group_ids = words.indices.to_numpy()
            metadata = {"block": block_id, "lang": lang}
            shard_ids = _hash_phrases(words.dictionary) % shards
            yield _build_relation_batches(
                metadata | {"n_words": 1},
                positions,
                group_ids,
                words.dictionary,
                shard_ids,
            )[1]
            yield from _join_adjacent_occurrences(
                metadata | {"n_words": 2},
                positions,
                group_ids,
                words.dictionary,
                shards,
            )


def _extract_word_occurrences(
    raw_texts: list[bytes],
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenise texts and return the word positions and dictionary-encoded words."""
    class_lookup = np.zeros(256, np.uint8)
    class_lookup[list(WORD_SEPARATORS)], class_lookup[list(SEGMENT_DELIMITERS)] = 1, 2
    data = np.frombuffer(b"\n".join([b"", *raw_texts, b""]).lower(), np.uint8)
    is_word_byte = (byte_classes := class_lookup[data]) == 0
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.append(0, ends - starts).cumsum(dtype=np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), *map(pa.py_buffer, (offsets, data[is_word_byte]))
    )
    deltas = np.ones(len(starts) + 1, np.int32)
    deltas[np.searchsorted(starts, np.flatnonzero(byte_classes == 2))] = 2
    return deltas[:-1].cumsum(), words.dictionary_encode()


def _count_shard(
    shard: pa.Table, min_count: int, emit_block_groups: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's frequent phrases and, optionally, the matching groups for each block."""
    phrase_lists = shard["phrases"].combine_chunks()
    langs = shard["lang"].combine_chunks()
    source_rows = pc.list_parent_indices(phrase_lists).to_numpy()
    phrases = phrase_lists.flatten()
    key_ids = _dictionary_encode(
        pa.array(
            _dictionary_encode(langs)[source_rows] << 32 | _dictionary_encode(phrases)
        )
    )
    totals = np.bincount(
        key_ids, shard["counts"].combine_chunks().flatten().to_numpy()
    ).astype(np.int64)
    frequent_idx = np.flatnonzero(totals[key_ids] >= min_count)

    unique_idx = frequent_idx[np.unique(key_ids[frequent_idx], return_index=True)[1]]
    key_cols = {
        "lang": langs.take(source_rows[unique_idx]),
        "phrase": phrases.take(unique_idx),
    }
    yield sparse_batch(
        _FREQUENT_PHRASE_SCHEMA,
        len(unique_idx),
        count=totals[key_ids[unique_idx]],
        **key_cols,
    )
    if emit_block_groups:
        group_offsets = (
            shard["first_group"].to_numpy() - phrase_lists.offsets.to_numpy()[:-1]
        )
        source_rows = source_rows[frequent_idx]
        starts, group_cols = group_into_lists(
            source_rows,
            groups=frequent_idx + group_offsets[source_rows],
            phrases=phrases.take(frequent_idx),
        )
        block_ids = shard["block"].to_numpy()[source_rows[starts]]
        langs = langs.take(source_rows[starts])
        yield sparse_batch(
            _FREQUENT_PHRASE_SCHEMA,
            len(starts),
            block=block_ids,
            lang=langs,
            **group_cols,
        )


def _extend_block(
    occurrences: pa.Table, frequent: pa.Table, shards: int
) -> Iterator[pa.RecordBatch]:
    """Semi-join a block's occurrences with its frequent groups and extend the matches by a word."""
    for n_words, block_id, lang, deltas, group_ids in iter_array_rows(
        occurrences.to_batches()
    ):
        lang_groups = frequent.filter(pc.equal(frequent["lang"], lang))
        frequent_ids, phrases = (
            lang_groups[name].combine_chunks().flatten()
            for name in ("groups", "phrases")
        )
        id_map = np.full(len(group_ids), -1)
        id_map[frequent_ids.to_numpy()] = np.arange(len(frequent_ids))
        group_ids = id_map[group_ids.to_numpy()]
        positions = deltas.to_numpy().cumsum()[group_ids >= 0]
        group_ids = group_ids[group_ids >= 0]
        metadata = {"n_words": n_words + 1, "block": block_id, "lang": lang}
        yield from _join_adjacent_occurrences(
            metadata, positions, group_ids, phrases, shards
        )


def _join_adjacent_occurrences(
    metadata: dict,
    positions: np.ndarray,
    group_ids: np.ndarray,
    phrases: pa.Array,
    shards: int,
) -> tuple[pa.RecordBatch, ...]:
    """Self-join occurrences on adjacent positions. As they are sorted, only the next can match."""
    if not len(left_idx := np.flatnonzero(positions[:-1] + 1 == positions[1:])):
        return ()
    pairs = (
        group_ids[left_idx].astype(np.int64) * len(phrases) + group_ids[left_idx + 1]
    )
    unique_pairs, extended_ids = np.unique(pairs, return_inverse=True)
    left_groups, right_groups = np.divmod(unique_pairs, len(phrases))
    last_words = pa.array([phrase.rpartition(b" ")[2] for phrase in _as_bytes(phrases)])
    parts = phrases.take(left_groups), last_words.view(pa.string()).take(right_groups)
    hashes = _hash_phrases(phrases)
    shard_ids = (
        hashes[left_groups] ^ hashes[right_groups] << 16 ^ hashes[right_groups] >> 16
    ) % shards
    extended_phrases = pc.binary_join_element_wise(*parts, " ")
    return _build_relation_batches(
        metadata, positions[left_idx], extended_ids, extended_phrases, shard_ids
    )


def _build_relation_batches(
    metadata: dict,
    positions: np.ndarray,
    group_ids: np.ndarray,
    phrases: pa.Array,
    shard_ids: np.ndarray,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Build the occurrence row and the per-shard group rows, renumbering groups in shard order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    id_map = np.empty(len(order), np.int32)
    id_map[order] = np.arange(len(order))
    deltas = to_single_row_list(np.diff(positions, prepend=0))
    remapped_ids = to_single_row_list(id_map[group_ids])
    shard_ids = shard_ids[order]
    counts = np.bincount(group_ids)[order]
    starts, group_cols = group_into_lists(
        shard_ids, phrases=phrases.take(order), counts=counts
    )
    group_cols |= {"shard": shard_ids[starts], "first_group": starts}
    return (
        sparse_batch(
            _RELATION_SCHEMA, 1, **metadata, steps=deltas, groups=remapped_ids
        ),
        sparse_batch(_RELATION_SCHEMA, len(starts), **metadata, **group_cols),
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _as_bytes(phrases: pa.Array) -> list[bytes]:
    return phrases.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def _hash_phrases(phrases: pa.Array) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, _as_bytes(phrases)), np.int64)
