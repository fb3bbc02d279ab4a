"""Exact substring deduplication using a distributed sparse suffix array.

Anchored suffixes (see `suffix_sort`) are range-partitioned by prefix (the `lead` column) using
sampled splitters. Ties are broken by a hash of the position, so partitions stay balanced even when
prefixes are skewed. Each suffix is shuffled as a fragment: the span of text its windows cover.
Partitions are read in size-bounded buckets. Each bucket is sorted with multikey quicksort, and
repeats are detected by comparing adjacent suffixes.

Only the first and last prefix of a bucket can also occur in other buckets. For these prefixes, one
fragment per distinct window is carried into another pass with longer prefixes and new splitters.
Duplicates therefore collapse in the first pass, and passes stop once the remaining fragments fit in
a single bucket.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.llm.arrays import merge_spans, replace_spans
from loadbay.llm.blocks import (
    Batches,
    iter_blocks,
    iter_records,
    to_batch,
    with_columns,
)
from loadbay.llm.corpus import (
    checkpoint,
    row_key,
    shard_count,
    broadcast_object,
    estimate_text_bytes,
    texts,
)
from loadbay.llm.suffix_sort import Anchoring, find_repeated_windows
from loadbay.llm.words import split_words, find_word_offsets

MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 51
BUCKET_BYTES = 8 * 2**20
BUCKETS_PER_RANGE = 4

# These two limits cap the prefix sample size. Larger inputs get more buckets per range partition.
MAX_RANGES = 2**14
SAMPLES_PER_RANGE = 32

# Keep one in this many fragments from the sampled texts.
_DOWNSAMPLE_FACTOR = 8
_STRIDE_SHRINKS = 6
_MIN_FRAGMENTS_PER_BUCKET = 16
_WORD_WIDTH = 4

# A span with empty text is a confirmed repeat; a span with text still needs to be checked.
_LOCATION_FIELDS = {"id": "int64", "content": "int64", "start": "int32", "end": "int32"}
_TEXT_SPAN_SCHEMA = pa.schema(_LOCATION_FIELDS | {"text": "binary"})
_FRAGMENT_SCHEMA = pa.schema(
    _LOCATION_FIELDS | {"text": "binary", "anchor": "int32", "range": "int32"}
)
_RANGE_KEY_SCHEMA = pa.schema({"lead": "binary", "lot": "int64"})
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, `removed` spans and `kept` bytes.

    A byte is removed if it is part of a substring of `min_bytes` bytes that also occurs elsewhere,
    in the same text or another. All occurrences are removed. `kept` is binary because a span
    boundary may split a character. If `min_words` is set, word-level suffixes are also sorted, using
    32-bit word hashes. This adds `passages`, the byte spans of repeated `min_words`-word sequences
    (ignoring whitespace differences), and `text`, the text with both kinds of repeats removed.

    Null, empty and short texts are unchanged. A duplicate row counts as another occurrence of its
    text. IDs may be null or non-unique, and texts may be any length. Other columns are ignored, and
    empty input produces empty output.
    """
    if min_bytes < 8 or (min_words is not None and min_words < 2):
        raise ValueError("a repeat has at least 8 bytes, or 2 words")
    texts_df = texts(documents, row_key())
    keyed_df = texts_df.select("row_key.*", "text")
    total_bytes = estimate_text_bytes(texts_df)
    spans_by_kind = {
        "removed": _find_repeated_spans(
            keyed_df, total_bytes, Anchoring.widest(min_bytes, 1), bucket_bytes
        )
    }
    if min_words:
        word_hashes_df = keyed_df.mapInArrow(_hash_words, keyed_df.schema)
        word_anchoring = Anchoring.widest(min_words, _WORD_WIDTH)
        spans_by_kind["passages"] = _find_repeated_spans(
            word_hashes_df, total_bytes // _WORD_WIDTH, word_anchoring, bucket_bytes
        )
    annotated_df = texts_df.join(
        checkpoint(_spans_by_row(spans_by_kind)).hint("merge"), "row_key", "left"
    )
    annotated_df = annotated_df.withColumns(
        {kind: F.coalesce(kind, F.array()) for kind in spans_by_kind}
    )
    kept_col = _remove_spans(F.col("removed")).cast("binary").alias("kept")
    output_cols = [
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "removed",
        kept_col,
    ]
    if not min_words:
        return annotated_df.select(*output_cols)
    all_spans = merge_spans(F.sort_array(F.concat("removed", "passages")))
    cleaned_col = F.make_valid_utf8(_remove_spans(all_spans)).alias("text")
    return annotated_df.mapInArrow(_passages_to_byte_spans, annotated_df.schema).select(
        *output_cols, "passages", cleaned_col
    )


def _remove_spans(spans: Column) -> Column:
    return replace_spans(F.col("text"), spans, lambda _: F.lit(""))


def _spans_by_row(spans_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Group repeated spans by `row_key`, with one column of merged spans per kind."""
    labelled_dfs = (
        spans_df.withColumn("kind", F.lit(kind))
        for kind, spans_df in spans_by_kind.items()
    )
    span = F.struct("start", "end")
    span_aggs = (
        F.collect_set(F.when(F.col("kind") == kind, span)).alias(kind)
        for kind in spans_by_kind
    )
    grouped = reduce(DataFrame.union, labelled_dfs).groupBy(
        F.struct("id", "content").alias("row_key")
    )
    return grouped.agg(*span_aggs).withColumns(
        {kind: merge_spans(F.sort_array(kind)) for kind in spans_by_kind}
    )


def _hash_words(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        words = split_words(block["text"])
        hashes = np.fromiter(map(xxhash.xxh32_intdigest, words.spellings), np.uint32)[
            words.codes
        ]
        hashed_texts = [
            row_hashes.tobytes()
            for row_hashes in np.split(hashes, words.counts.cumsum()[:-1])
        ]
        yield with_columns(block, text=pa.array(hashed_texts, pa.binary()))


def _passages_to_byte_spans(batches: Batches) -> Batches:
    def to_byte_spans(text: pa.Scalar, spans: list[dict]) -> list[dict]:
        starts, ends = find_word_offsets(text.as_py()) if spans else ((), ())
        return [
            {"start": starts[span["start"]], "end": ends[span["end"] - 1]}
            for span in spans
        ]

    for block in iter_blocks(batches):
        word_spans = block["passages"]
        col_index = block.schema.get_field_index("passages")
        byte_spans = pa.array(
            map(to_byte_spans, block["text"], word_spans.to_pylist()), word_spans.type
        )
        yield block.set_column(col_index, block.field(col_index), byte_spans)


def _find_repeated_spans(
    df: DataFrame, num_windows: int, anchoring: Anchoring, bucket_bytes: int
) -> DataFrame:
    """Find repeated spans in token sequences; `num_windows` estimates the total window count."""
    length, width, _ = anchoring
    bucket_bytes = max(bucket_bytes, _MIN_FRAGMENTS_PER_BUCKET * 2 * length * width)
    pending_df = df.selectExpr("id", "content", "0 AS start", "text")
    num_spans = 0
    repeat_dfs = []
    while num_windows or not repeat_dfs:
        num_fragments = min(
            num_spans + math.ceil(2 * num_windows / (anchoring.stride + 1)), num_windows
        )
        result_df = checkpoint(
            _run_dedup_pass(
                pending_df, num_windows, num_fragments, anchoring, bucket_bytes
            )
        )
        repeat_dfs.append(result_df.where("length(text) = 0").drop("text"))
        boundary_df = result_df.where("length(text) > 0")
        remaining_counts_df = boundary_df.selectExpr(
            "count(*)", f"sum(end - start - {length - 1})"
        )
        num_spans, num_windows = remaining_counts_df.first()
        pending_df = boundary_df.drop("end")
        anchoring = anchoring._replace(
            stride=math.ceil(anchoring.stride / _STRIDE_SHRINKS)
        )
    return reduce(DataFrame.union, repeat_dfs)


def _run_dedup_pass(
    spans_df: DataFrame,
    num_windows: int,
    num_fragments: int,
    anchoring: Anchoring,
    bucket_bytes: int,
) -> DataFrame:
    length, width, _ = anchoring
    shuffle_bytes = (num_windows + num_fragments * (length - 1)) * width
    max_ranges = min(max(num_fragments // _MIN_FRAGMENTS_PER_BUCKET, 1), MAX_RANGES)
    num_ranges = min(
        shard_count(spans_df, shuffle_bytes, BUCKETS_PER_RANGE * bucket_bytes),
        max_ranges,
    )
    splitters = (
        _sample_range_boundaries(spans_df, num_fragments, num_ranges, anchoring)
        if num_ranges > 1
        else []
    )
    assign_ranges = partial(
        _assign_ranges, anchoring, broadcast_object(spans_df, splitters)
    )
    find_repeats = partial(_find_range_repeats, anchoring, len(splitters), bucket_bytes)
    return (
        spans_df.mapInArrow(assign_ranges, from_arrow_schema(_FRAGMENT_SCHEMA))
        .repartitionById(len(splitters) + 1, "range")
        .withColumn(
            "lead",
            F.expr(f"substr(text, anchor * {width} + 1, {anchoring.lead * width})"),
        )
        .sortWithinPartitions("lead")
        .mapInArrow(find_repeats, from_arrow_schema(_TEXT_SPAN_SCHEMA))
    )


def _sample_range_boundaries(
    spans_df: DataFrame, num_fragments: int, num_ranges: int, anchoring: Anchoring
) -> list:
    """Sample the range boundary keys. Sampling affects only partitioning, never the result."""

    def extract_keys(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            yield to_batch(
                [key for key, _ in _extract_fragments(anchoring, block)],
                _RANGE_KEY_SCHEMA,
            )

    sample_size = num_ranges * SAMPLES_PER_RANGE
    text_fraction = min(1.0, _DOWNSAMPLE_FACTOR * sample_size / num_fragments)
    keys_df = spans_df.sample(text_fraction, seed=1).mapInArrow(
        extract_keys, from_arrow_schema(_RANGE_KEY_SCHEMA)
    )
    downsampled_df = keys_df.sample(
        min(1.0, sample_size / (num_fragments * text_fraction)), seed=2
    )
    sample = sorted(
        (bytes(prefix), salt)
        for prefix, salt in downsampled_df.orderBy(F.rand(3)).take(2 * sample_size)
    )
    return (
        [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]
        if sample
        else []
    )


def _assign_ranges(
    anchoring: Anchoring, splitters: Broadcast, batches: Batches
) -> Batches:
    for block in iter_blocks(batches):
        boundaries, fragments = splitters.value, _extract_fragments(anchoring, block)
        yield to_batch(
            [(*row, bisect_right(boundaries, key)) for key, row in fragments],
            _FRAGMENT_SCHEMA,
        )


def _extract_fragments(
    anchoring: Anchoring, block: pa.RecordBatch
) -> Iterator[tuple[tuple, tuple]]:
    """Yield (range key, row) for each text's distinct fragments, marking duplicates as repeats.

    Each text is processed independently, so a task retry emits the same rows for any input order.
    """
    width = anchoring.width
    prefix_length = anchoring.lead
    for row_id, content_hash, offset, text in iter_records([block]):
        first_spans, repeated_spans = {}, []
        for anchor, start, end in anchoring.runs(text):
            fragment = text[start * width : end * width]
            if (first_span := first_spans.setdefault(fragment, (start, end))) != (
                start,
                end,
            ):
                repeated_spans += first_span, (start, end)
                continue
            key = text[anchor * width : (anchor + prefix_length) * width], hash(
                (row_id, content_hash, start)
            )
            yield key, (
                row_id,
                content_hash,
                offset + start,
                offset + end,
                fragment,
                anchor - start,
            )
        for start, end in _merge_intervals(repeated_spans):
            key = text[start * width : (start + prefix_length) * width], hash(
                (row_id, content_hash, start)
            )
            yield key, (row_id, content_hash, offset + start, offset + end, b"", 0)


def _merge_intervals(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find_range_repeats(
    anchoring: Anchoring, last_range: int, bucket_bytes: int, batches: Batches
) -> Batches:
    """Yield a partition's repeated spans, plus the bucket-boundary fragments for the next pass."""
    buckets = pairwise(chain(iter_blocks(batches, bucket_bytes), [None]))
    for bucket_index, (bucket, next_bucket) in enumerate(buckets):
        range_id = bucket["range"][0].as_py()
        is_known_repeat = pc.equal(bucket["lead"], b"")
        yield bucket.filter(is_known_repeat).select(_TEXT_SPAN_SCHEMA.names)
        if len(bucket := bucket.filter(pc.invert(is_known_repeat))):
            has_neighbour = [
                bucket_index > 0 or range_id > 0,
                next_bucket is not None or range_id < last_range,
            ]
            boundary_prefixes = (
                bucket["lead"].take([0, len(bucket) - 1]).filter(has_neighbour)
            )
            yield from _sort_bucket(anchoring, bucket, boundary_prefixes)


def _sort_bucket(
    anchoring: Anchoring, bucket: pa.RecordBatch, boundary_prefixes: pa.Array
) -> Batches:
    tokens = np.frombuffer(b"".join(bucket["text"].to_pylist()), f"u{anchoring.width}")
    ids, content_hashes, offsets, end_offsets, anchors = (
        bucket[c].to_numpy() for c in (*_LOCATION_FIELDS, "anchor")
    )
    starts, ends, is_first = find_repeated_windows(
        tokens, end_offsets - offsets, anchors, anchoring
    )
    columns = [
        ids,
        content_hashes,
        offsets + starts,
        offsets + ends,
        pa.repeat(b"", len(bucket)),
    ]
    yield pa.record_batch(columns, _TEXT_SPAN_SCHEMA).filter(ends > 0)
    needs_next_pass = pc.and_(pc.is_in(bucket["lead"], boundary_prefixes), is_first)
    yield bucket.filter(needs_next_pass).select(_TEXT_SPAN_SCHEMA.names)
