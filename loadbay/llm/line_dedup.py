"""Corpus-wide deduplication of multi-line chunks, using only DataFrame operations.

Texts are split by content-defined chunking: a rolling hash over the last few line hashes sets each
boundary. Boundaries depend only on nearby content, so a passage is split the same way at any
offset. The first pass removes duplicate multi-line chunks. Duplicates rarely align with chunk
boundaries, and a short one may fall entirely within a chunk, so a second pass compares the
remaining lines in sliding windows of the minimum length. This extends each removed chunk to cover
the whole duplicate passage.

Both passes first count line spans by hash alone. Only spans with a duplicate hash are grouped by
content, and only byte-identical spans are removed. All counts use partial aggregation before the
shuffle. The duplicate lists grow with the corpus, so they are never broadcast.

Throughout this module, `solid` holds the indices of a text's non-blank lines.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.arrays import let
from loadbay.llm.corpus import checkpoint, row_key, texts
from loadbay.operators.joins import skew_join

MIN_LINES = 2


@dataclass(frozen=True)
class ChunkingConfig:
    """Average chunk size (`chunk_lines`) and rolling hash window size, in non-blank lines."""

    chunk_lines: int = 3
    window_lines: int = 2

    def chunks(self, lines: Column, solid: Column) -> Column:
        """Return each chunk's start index in `solid` (`place`) and its `length`."""

        def is_chunk_end(hashes: Column, pos: Column) -> Column:
            # Gear hash: each line's hash is shifted left by one bit for every line after it.
            window = (F.get(hashes, pos - lag) for lag in range(self.window_lines))
            shifted = (
                F.shiftleft(F.coalesce(h, F.lit(0)), lag)
                for lag, h in enumerate(window)
            )
            rolling_hash = F.shiftrightunsigned(reduce(Column.bitwiseXOR, shifted), 32)
            return (rolling_hash % self.chunk_lines == 0) | (pos == F.size(hashes) - 1)

        def to_span(ends: Column, end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1) + 1, F.lit(0))
            return _line_span(start, end - start + 1)

        hashes = F.transform(
            solid, lambda line_index: F.xxhash64(F.get(lines, line_index))
        )
        positions = F.transform(solid, lambda _, pos: pos)
        ends = let(
            hashes,
            lambda bound: F.filter(positions, lambda pos: is_chunk_end(bound, pos)),
        )
        return let(
            ends,
            lambda bound: F.transform(bound, lambda end, i: to_span(bound, end, i)),
        )


def chunk_documents(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split each document, returning `doc_id` and the texts of its `chunks` in order."""

    def split_chunks(lines: Column, solid: Column) -> Column:
        return F.transform(
            chunking.chunks(lines, solid), lambda chunk: _span_text(lines, solid, chunk)
        )

    return texts(documents, kind="string").select(
        "doc_id", _apply_to_lines(split_chunks).alias("chunks")
    )


def remove_repeated_chunks(
    documents: DataFrame,
    *,
    min_lines: int = MIN_LINES,
    keep_first: bool = True,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, and total and removed line and chunk counts.

    Lines are split on line feeds. A passage of at least `min_lines` non-blank lines is removed,
    along with any blank lines inside it, if it is duplicated within or across documents. With
    `keep_first`, its first occurrence in the smallest `doc_id` is kept (null ids sort last).
    `n_edge_lines` counts the removed lines that were not part of a duplicate chunk.

    Null text is returned as an empty string. Rows that share an id are distinguished by text, and
    one copy of a duplicate row counts as the first. Long texts are searched in full. Other columns
    are ignored, and empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    texts_df = texts(documents, row_key(), kind="string")

    def get_eligible_chunks(lines: Column, solid: Column) -> Column:
        return F.filter(
            chunking.chunks(lines, solid), lambda chunk: chunk["length"] >= min_lines
        )

    def get_sliding_windows(_: Column, solid: Column) -> Column:
        starts = F.slice(solid, 1, F.greatest(F.size(solid) - min_lines + 1, F.lit(0)))
        return F.transform(starts, lambda _, pos: _line_span(pos, F.lit(min_lines)))

    duplicate_chunks = _find_duplicate_spans(
        texts_df, _hash_spans(texts_df, get_eligible_chunks)
    )
    window_starts_expr = (
        f"explode(sequence(place, place + length - {min_lines})) AS place"
    )
    covered_windows = (
        duplicate_chunks.where("NOT is_first")
        .selectExpr("row_key", window_starts_expr)
        .hint("merge")
    )
    duplicate_windows = _find_duplicate_spans(
        texts_df,
        _hash_spans(texts_df, get_sliding_windows).join(
            covered_windows, ["row_key", "place"], "left_anti"
        ),
    )

    duplicates = duplicate_chunks.selectExpr("*", "true AS is_chunk").union(
        duplicate_windows.selectExpr("*", "false")
    )
    spans_agg = F.collect_set(
        F.struct("place", "length", "is_first", "is_chunk")
    ).alias("repeats")
    duplicates_by_row = checkpoint(duplicates.groupBy("row_key").agg(spans_agg))
    annotated = texts_df.join(duplicates_by_row.hint("merge"), "row_key", "left")
    copy_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    annotated = annotated.withColumn(
        "spares_first", F.lit(keep_first) & (copy_number == 1)
    )
    spans_to_remove = F.expr(
        "filter(coalesce(repeats, array()), r -> NOT (r.is_first AND spares_first))"
    )
    result = _apply_to_lines(partial(_remove_line_spans, spans_to_remove, chunking))
    return annotated.select("doc_id", F.inline(F.array(result)))


def _apply_to_lines(func: Callable[[Column, Column], Column]) -> Column:
    """Call `func` with the lines of `text` and the indices of the non-blank lines."""

    def find_non_blank(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)
        return F.filter(
            indices, lambda line_index: F.get(lines, line_index).rlike(r"\S")
        )

    return let(
        F.split("text", "\n"),
        lambda lines: let(find_non_blank(lines), lambda indices: func(lines, indices)),
    )


def _line_span(start: Column, length: Column) -> Column:
    return F.struct(start.alias("place"), length.alias("length"))


def _line_range(solid: Column, span: Column) -> tuple[Column, Column]:
    return F.get(solid, span["place"]), F.get(solid, span["place"] + span["length"] - 1)


def _span_text(lines: Column, solid: Column, span: Column) -> Column:
    first, last = _line_range(solid, span)
    return F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")


def _run_hash(span_text: Column) -> Column:
    return F.xxhash64(span_text)


def _hash_spans(
    texts_df: DataFrame, get_spans: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return `row_key`, `place`, `length` and `hash` for each span produced by `get_spans`."""

    def with_hashes(lines: Column, solid: Column) -> Column:
        def add_hash(span: Column) -> Column:
            return span.withField("hash", _run_hash(_span_text(lines, solid, span)))

        return F.transform(get_spans(lines, solid), add_hash)

    return texts_df.select("row_key", F.inline(_apply_to_lines(with_hashes)))


def _find_duplicate_spans(texts_df: DataFrame, hashed_spans: DataFrame) -> DataFrame:
    """Return spans with a byte-identical duplicate, flagging first occurrences with `is_first`."""

    def with_texts(lines: Column, solid: Column) -> Column:
        return F.transform(
            "wanted", lambda span: span.withField("run", _span_text(lines, solid, span))
        )

    hashed_spans = checkpoint(hashed_spans)
    duplicate_hashes = checkpoint(
        hashed_spans.groupBy("hash").count().where("count > 1").drop("count")
    )
    candidates_by_row = checkpoint(
        hashed_spans.join(duplicate_hashes.hint("merge"), "hash", "left_semi")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("place", "length", "hash")).alias("wanted"))
    )
    candidate_docs = texts_df.join(candidates_by_row.hint("merge"), "row_key")
    candidates = checkpoint(
        candidate_docs.select(
            "doc_id", "row_key", F.inline(_apply_to_lines(with_texts))
        )
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", "row_key", "place"
    )
    duplicate_groups = checkpoint(
        candidates.groupBy("hash", "run")
        .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
        .where("copies > 1")
    )
    duplicates = skew_join(
        candidates, duplicate_groups, ["hash", "run"], ["row_key", "place"], "inner"
    )
    is_first_expr = "row_key = first.row_key AND place = first.place AS is_first"
    return checkpoint(
        duplicates.selectExpr("row_key", "place", "length", is_first_expr)
    )


def _remove_line_spans(
    surplus: Column, chunking: ChunkingConfig, lines: Column, solid: Column
) -> Column:
    def get_line_indices(spans: Column) -> Column:
        ranges = F.transform(spans, lambda span: F.sequence(*_line_range(solid, span)))
        return F.array_distinct(F.flatten(ranges))

    def build_result(retained_indices: Column) -> Column:
        retained_lines = F.transform(
            retained_indices, lambda line_index: F.get(lines, line_index)
        )
        n_removed = F.size(lines) - F.size(retained_indices)
        removed_chunks = F.filter(surplus, lambda span: span["is_chunk"])
        return F.struct(
            F.array_join(retained_lines, "\n").alias("text"),
            F.size(lines).alias("n_lines"),
            n_removed.alias("n_lines_removed"),
            F.size(chunking.chunks(lines, solid)).alias("n_chunks"),
            F.size(removed_chunks).alias("n_chunks_removed"),
            (n_removed - F.size(get_line_indices(removed_chunks))).alias(
                "n_edge_lines"
            ),
        )

    return let(
        F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), get_line_indices(surplus)
        ),
        build_result,
    )
