"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) over a full corpus.

Every n-gram of every distinct text is counted by its 64-bit hash, with no pruning, broadcasting or
vocabulary limit. Texts are tokenised once into checkpointed blocks. From the highest order down,
per-block counts are aggregated with `hash_arrays`, and each block receives the totals for its own
n-grams. The block uses these to compute its partial counts for the next lower order and, finally,
to score its texts.

An exact model shuffles several times the size of the corpus. Each step therefore processes its keys
in multiple passes, so executor disks hold shuffle data for only one pass at a time.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from loadbay.llm import hash_arrays
from loadbay.llm.blocks import (
    BLOCK_BYTES,
    Batches,
    iter_blocks,
    numbered_blocks,
    to_single_row_list,
    with_columns,
)
from loadbay.llm.corpus import CheckpointStore, shard_count, estimate_text_bytes
from loadbay.llm.hash_arrays import (
    HASH_ARRAY_SCHEMA,
    by_shard,
    concat_list_columns,
    shard_of,
)
from loadbay.llm.ngrams import BlockNgrams, CountStats, tokenise_block, hash_vocabulary
from loadbay.llm.words import (
    TEXT_METRICS,
    Words,
    count_non_punctuation_words,
    concat_words,
    compute_text_metrics,
    split_words,
)

_TOKEN_BLOCK_DDL = "block long, chain binary, vocabulary binary, lengths array<long>"

# Word splitting uses many times the text's size in memory, so process each block in chunks.
_BYTES_AT_ONCE = 2 * 2**20


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These affect the execution plan but never the scores."""

    block_bytes: int = 4 * BLOCK_BYTES
    shard_passes: int = 5
    block_passes: int = 10
    least_pass_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class KneserNey:
    """A trained model: a table of sorted hash arrays and count statistics per order, from 1 up."""

    arrays: list[DataFrame]
    tallies: list[CountStats]
    shards: int


def train(
    rows: DataFrame, order: int, layout: PartitionConfig = PartitionConfig()
) -> KneserNey:
    """Train and checkpoint a model on the distinct word sequences in a binary `text` column."""
    corpus = _TokenisedCorpus(rows, layout)
    sums, tallies = corpus.count(order, keep_arrays=True)
    arrays = [df.where("block IS NULL").select(*HASH_ARRAY_SCHEMA.names) for df in sums]
    return KneserNey(arrays, tallies, corpus.shards)


def score(
    model: KneserNey,
    rows: DataFrame,
    layout: PartitionConfig = PartitionConfig(),
    hedge: float = 0,
) -> DataFrame:
    """Score each row, replacing its binary `text` with `TEXT_METRICS` and `bits_per_word`.

    The end-of-text token counts as a word. Punctuation-only tokens add bits but not words, so
    separators cannot dilute a text's surprisal. `unigram_bits` is the per-word surprisal under the
    unigram model alone, and `digest` is identical for texts with the same word sequence.

    A large cluster of near-duplicates takes almost all the probability mass after each of its
    words. Mixing in the unigram model with weight `hedge` bounds the penalty on other texts.
    """
    corpus = _TokenisedCorpus(rows, layout, model.shards)
    arrays_by_order = enumerate(model.arrays, 1)
    sums = [
        corpus.by_shard(order, arrays, hash_arrays.look_up)
        for order, arrays in arrays_by_order
    ]
    return corpus.scores(sums, model.tallies, leave_out=False, hedge=hedge)


def score_leave_one_out(
    rows: DataFrame,
    order: int,
    layout: PartitionConfig = PartitionConfig(),
    hedge: float = 0,
) -> DataFrame:
    """Score each row as in `score`, using a model of all other texts.

    This prevents noisy text from scoring well on its own n-grams. Only the discounts and the
    vocabulary size come from the full corpus.
    """
    corpus = _TokenisedCorpus(rows, layout)
    return corpus.scores(
        *corpus.count(order, keep_arrays=False), leave_out=True, hedge=hedge
    )


class _TokenisedCorpus:
    """Tokenised blocks, with operations that shuffle counts between block and shard groupings."""

    def __init__(
        self, rows: DataFrame, layout: PartitionConfig, shards: int | None = None
    ):
        text_bytes = estimate_text_bytes(rows)
        self.shards = shards or shard_count(rows, text_bytes, layout.block_bytes // 2)
        passes_for_size = max(math.ceil(text_bytes / layout.least_pass_bytes), 1)
        max_passes = {"shard": layout.shard_passes, "block": layout.block_passes}
        self._passes = {
            key: min(passes_for_size, passes) for key, passes in max_passes.items()
        }
        self._shelf = CheckpointStore(rows.sparkSession)
        metric_fields = (f"{name} long" for name in (*TEXT_METRICS, "spelled"))
        metadata_ddl = ", ".join(
            [rows.drop("text").schema.toDDL(), *metric_fields, "digest binary"]
        )
        schema = f"{_TOKEN_BLOCK_DDL}, texts array<struct<{metadata_ddl}>>"
        self._blocks = self._put(
            rows.mapInArrow(partial(_tokenise, layout), schema), "block"
        )

    def count(
        self, max_order: int, keep_arrays: bool
    ) -> tuple[list[DataFrame], list[CountStats]]:
        """Return the `hash_arrays.add_up` output and count statistics for each order, from 1 up."""
        positions = self._blocks.select(
            "block", F.posexplode("texts.digest").alias("place", "digest")
        )
        first_positions = positions.groupBy("digest").agg(
            F.min(F.struct("block", "place")).alias("first")
        )
        block_inputs = self._put(first_positions.select("first.*"), "block")
        sums = []
        shards = self.shards
        for order in range(max_order, 0, -1):
            count_block = partial(
                _count_occurrences if order == max_order else _count_continuations,
                order,
                shards,
            )
            parts = self._by_block(
                block_inputs, count_block, HASH_ARRAY_SCHEMA, "shard"
            )
            sum_counts = partial(hash_arrays.add_up, keep_array=keep_arrays)
            sums.insert(
                0,
                block_inputs := self.by_shard(
                    order, reduce(DataFrame.union, parts), sum_counts
                ),
            )
            for part in parts:
                self._shelf.drop(part)
        return sums, list(map(_collect_count_stats, sums))

    def by_shard(self, order: int, arrays: DataFrame, func: Callable) -> DataFrame:
        """Cogroup the n-gram keys of one order with `arrays` by shard, and apply `func`."""
        blocks = self._blocks.drop(
            "texts", *(() if order > 1 else ("chain", "lengths"))
        )
        parts, passes = [], self._passes["shard"]
        for pass_index in range(passes):
            emit_keys = partial(
                _emit_ngram_keys, order, self.shards, passes, pass_index
            )
            query_keys = blocks.mapInArrow(
                emit_keys, from_arrow_schema(HASH_ARRAY_SCHEMA)
            )
            pass_arrays = self._pass(arrays, "shard", pass_index)
            results = _apply_cogrouped(
                query_keys, pass_arrays, "shard", func, HASH_ARRAY_SCHEMA
            )
            parts.append(self._put(results, "block"))
        return reduce(DataFrame.union, parts)

    def scores(
        self, sums: list[DataFrame], tallies: list[CountStats], **how
    ) -> DataFrame:
        """Score each text using its block's aggregated counts for every order."""
        sums_with_order = (
            df.withColumn("order", F.lit(order)) for order, df in enumerate(sums, 1)
        )
        output_template = self._blocks.selectExpr(
            "inline(texts)", "0d bits_per_word", "0d unigram_bits"
        )
        score_block = partial(_score_block, tallies, how)
        schema = to_arrow_schema(output_template.schema)
        parts = self._by_block(
            reduce(DataFrame.union, sums_with_order), score_block, schema, None
        )
        self._shelf.drop(self._blocks)
        return reduce(DataFrame.union, parts).drop("spelled")

    def _by_block(
        self,
        block_inputs: DataFrame,
        func: Callable,
        schema: pa.Schema,
        next_key: str | None,
    ) -> list[DataFrame]:
        parts = []
        for pass_index in range(self._passes["block"]):
            sides = (
                self._pass(side, "block", pass_index)
                for side in (self._blocks, block_inputs)
            )
            parts.append(
                self._put(_apply_cogrouped(*sides, "block", func, schema), next_key)
            )
        return parts

    def _put(self, rows: DataFrame, key: str | None) -> DataFrame:
        """Checkpoint the rows, partitioned so each pass over `key` reads only its own partition."""
        if key is None:
            return self._shelf.put(rows)
        return self._shelf.put(
            rows.withColumn("pass", F.col(key) % self._passes[key]), "pass"
        )

    def _pass(self, rows: DataFrame, key: str, number: int) -> DataFrame:
        pass_column = (
            F.col("pass") if "pass" in rows.columns else F.col(key) % self._passes[key]
        )
        return rows.where(pass_column == number).drop("pass")


def _apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[..., Iterable],
    schema: pa.Schema,
) -> DataFrame:
    def process_group(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        batches = (
            [batch.cast(schema) for batch in func(left_table, right_table)]
            if len(left_table)
            else []
        )
        _release_buffers()
        return pa.Table.from_batches(batches, schema)

    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(process_group, from_arrow_schema(schema))


def _collect_count_stats(sums: DataFrame) -> CountStats:
    entries = sums.select(F.posexplode("tally")).groupBy("pos").sum("col")
    *counts_of_counts, total = map(
        ({pos: 0 for pos in range(6)} | dict(entries.collect())).get, range(6)
    )
    return CountStats(counts_of_counts, total)


def _release_buffers() -> None:
    """Release unused memory from Arrow's pool.

    Arrow otherwise retains freed buffers for the worker's lifetime, where NumPy cannot reuse them.
    """
    pa.default_memory_pool().release_unused()


def _tokenise(layout: PartitionConfig, batches: Batches) -> Batches:
    for block_id, block in numbered_blocks(batches, layout.block_bytes):
        yield _build_block_row(block_id, block)
        _release_buffers()


def _build_block_row(number: int, block: pa.RecordBatch) -> pa.RecordBatch:
    words, metadata = _compute_text_metrics(block)
    _release_buffers()
    vocabulary, tokens = tokenise_block(words)
    token_hashes = np.split(
        BlockNgrams(vocabulary, tokens, words.counts).keys(1),
        (words.counts + 2).cumsum(),
    )
    digests = pa.array(map(xxhash.xxh3_128_digest, token_hashes[:-1]), pa.binary())
    metadata = with_columns(metadata, digest=digests)
    row = {"block": [number], "chain": [tokens], "vocabulary": [vocabulary]}
    list_columns = {
        "lengths": to_single_row_list(words.counts),
        "texts": to_single_row_list(metadata.to_struct_array()),
    }
    return pa.record_batch(row | list_columns)


def _compute_text_metrics(block: pa.RecordBatch) -> tuple[Words, pa.RecordBatch]:
    """Return a block's words, and its rows with `text` replaced by text metrics."""
    word_chunks, metric_batches = [], []
    for chunk in iter_blocks([block], _BYTES_AT_ONCE):
        word_chunks.append(words := split_words(chunk["text"]))
        metrics = compute_text_metrics(chunk["text"], words)
        metric_batches.append(
            with_columns(chunk, **metrics, spelled=count_non_punctuation_words(words))
        )
    return concat_words(word_chunks), pa.concat_batches(metric_batches)


def _read_block_ngrams(block: pa.Table | pa.RecordBatch) -> tuple[int, BlockNgrams]:
    """Read the block ID and n-grams from a tokenised block row."""
    block_id, *token_data = (
        block[name][0].as_py() for name in ("block", "vocabulary", "chain")
    )
    return block_id, BlockNgrams(*token_data, block["lengths"][0].values.to_numpy())


def _emit_ngram_keys(
    order: int, shards: int, passes: int, turn: int, batches: Batches
) -> Batches:
    is_in_pass = np.arange(shards) % passes == turn
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        vocabulary = block["vocabulary"][0].as_py()
        keys = (
            _read_block_ngrams(block)[1].keys(order)
            if order > 1
            else hash_vocabulary(vocabulary)
        )
        keys = np.sort(keys[is_in_pass[shard_of(keys, shards)]])
        keys = keys[np.diff(keys, prepend=keys[:1] ^ 1) != 0]
        yield by_shard(block["block"][0].as_py(), keys, shards, keys=keys)


def _count_occurrences(
    order: int, shards: int, block: pa.Table, firsts: pa.Table
) -> Batches:
    block_id, ngrams = _read_block_ngrams(block)
    keys, columns = ngrams.occurrences(order, firsts["place"].to_numpy())
    yield by_shard(block_id, keys, shards, **columns)


def _count_continuations(
    order: int, shards: int, block: pa.Table, longer: pa.Table
) -> Batches:
    block_id, ngrams = _read_block_ngrams(block)
    keys, columns = ngrams.continuations(order, concat_list_columns(longer, "shard"))
    yield by_shard(block_id, keys, shards, **columns)


def _score_block(
    tallies: list[CountStats], how: dict, block: pa.Table, sums: pa.Table
) -> Batches:
    model = [
        (
            concat_list_columns(sums.filter(pc.equal(sums["order"], order)), "shard"),
            count_stats,
        )
        for order, count_stats in enumerate(tallies, 1)
    ]
    _release_buffers()
    metadata = pa.RecordBatch.from_struct_array(block["texts"][0].values)
    bits_per_word, unigram_bits = _read_block_ngrams(block)[1].bits(model, **how) / (
        metadata["spelled"].to_numpy() + 1
    )
    yield with_columns(metadata, bits_per_word=bits_per_word, unigram_bits=unigram_bits)
