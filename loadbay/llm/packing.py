"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are split only if they exceed the maximum sequence length. The pieces are hash-partitioned
into pools of bounded size, each a representative sample of the corpus. Each pool is packed
independently with best-fit decreasing: the longest piece goes first, into the open sequence of any
length that fits it most tightly. If none fits, a new sequence is opened at the length with the
lowest cost per token, given the tokens left to place. Finally, each sequence is shrunk to the
cheapest length that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.blocks import Batches, iter_blocks
from loadbay.llm.bpe import count_tokens, encode_to_bytes
from loadbay.llm.corpus import CheckpointStore, checkpoint
from loadbay.llm.tokenizer import ByteLevelBpe

LENGTHS = (512, 1024, 2048, 4096, 8192)
POOL_PIECES = 20_000

_PLACEMENT_COLUMNS = ("sequence_id", "capacity", "position")
_COPY_BATCH_SIZE = 2**16

# Number of buckets used when collecting the pieces of a heavily duplicated row into lists.
_CUT_LIST_COUNT = 2**12


def training_costs(
    lengths: Sequence[int] = LENGTHS,
    overhead: float = 64,
    attention_parity: int = 2**16,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead, length and attention.

    Attention cost is quadratic, and equals the linear cost at `attention_parity` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_documents(
    documents: DataFrame, tokenizer_path: str | None = None, **options
) -> DataFrame:
    """Run `pack` on the BPE token count of each full text. Null text has zero tokens."""
    return pack(count_tokens(documents, tokenizer_path), **options)


def pack_texts(
    documents: DataFrame, tokenizer_path: str | None = None, **options
) -> DataFrame:
    """Encode each full text once and pack it as in `pack_encoded`, shuffling token ids as bytes."""
    tokenizer = ByteLevelBpe(tokenizer_path)
    encoded = CheckpointStore(documents.sparkSession).put(
        encode_to_bytes(documents, tokenizer)
    )
    id_width = tokenizer.id_type.itemsize
    slice_expr = f"substr(ids, int(cut.first_token) * {id_width} + 1, int(cut.n_tokens) * {id_width})"
    pieces = _pack_and_slice_ids(
        encoded, f"length(ids) DIV {id_width}", slice_expr, **options
    )
    schema = ", ".join(
        [*(f"{name} long" for name in pieces.columns[:-1]), "ids array<int>"]
    )
    return pieces.mapInArrow(partial(_with_id_lists, tokenizer.id_type), schema)


def pack_encoded(encoded: DataFrame, **options) -> DataFrame:
    """Run `pack` on a stored table of `doc_id` and token `ids`, slicing `ids` for each piece.

    Rows with a null or shared id are distinguished by their tokens. Null `ids` count as empty.
    """
    normalised = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, array()) AS ids"
    )
    slice_expr = "slice(ids, int(cut.first_token) + 1, int(cut.n_tokens))"
    return _pack_and_slice_ids(normalised, "size(ids)", slice_expr, **options)


def pack(
    token_counts: DataFrame,
    costs: Mapping[int, float] | None = None,
    pool_pieces: int = POOL_PIECES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Pack rows of `doc_id` and `n_tokens` into sequences whose lengths are the keys of `costs`.

    Each output row assigns `n_tokens` tokens of `doc_id`, starting at `first_token`, to `position`
    in the sequence `sequence_id` of length `capacity`. Every token is placed exactly once.

    A row with a zero, null or negative token count produces one output row with a null sequence.
    Null ids and duplicate rows are packed like any other row. Ties are broken by id, so the result
    does not depend on partitioning. Integer columns named in `also` are passed through with the id,
    and other columns are ignored. Empty input produces empty output.
    """
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    max_length = max(costs)
    row_counts = checkpoint(
        token_counts.selectExpr(
            "bigint(doc_id) doc_id", "greatest(bigint(n_tokens), 0L) total", *also
        )
        .groupBy("doc_id", "total", *also)
        .agg(F.count("*").alias("copies"))
    )
    n_pieces = (
        row_counts.selectExpr(f"sum(copies * ceil(total / {max_length}))").first()[0]
        or 1
    )
    exploded = _explode_copies(row_counts)
    pieces = (
        exploded.where("total > 0")
        .withColumn(
            "first_token", F.expr(f"explode(sequence(0L, total - 1, {max_length}L))")
        )
        .selectExpr(
            f"pmod(xxhash64(*), {math.ceil(n_pieces / pool_pieces)}) AS pool",
            "doc_id",
            "first_token",
            f"least(total - first_token, {max_length}) AS n_tokens",
            *also,
        )
    )
    schema = ", ".join(
        f"{name} long" for name in (*_PLACEMENT_COLUMNS, *pieces.columns[1:])
    )
    packed = pieces.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(costs, pool), schema
    )
    empty_docs = exploded.where("total = 0").selectExpr(
        "doc_id", "0L first_token", "0L n_tokens", *also
    )
    return packed.unionByName(empty_docs, allowMissingColumns=True)


def build_padded_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Assemble `pack_encoded` output into `sequence_id`, `ids` padded to capacity, and `starts`.

    `starts` holds the start offset of each piece. Attention should not cross these boundaries.
    """
    sorted_pieces_expr = "sort_array(collect_list(struct(position, ids))) AS pieces"
    return (
        pieces.where("n_tokens > 0")
        .groupBy("sequence_id", "capacity")
        .agg(F.expr(sorted_pieces_expr), F.sum("n_tokens").alias("used"))
        .selectExpr(
            "sequence_id",
            f"flatten(pieces.ids) || array_repeat({pad_id}, int(capacity - used)) AS ids",
            "pieces.position AS starts",
        )
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return (sequence id, final capacity, offset) per piece, given `sizes` in descending order."""
    open_sequences: list[tuple[int, int]] = []
    used = []
    placements = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        if (best_index := bisect_left(open_sequences, (size, 0))) < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_index)
        else:
            free_space, sequence_id = _choose_cheapest_length(
                costs, size, remaining_tokens
            ), len(used)
            used.append(0)
        placements.append((sequence_id, used[sequence_id]))
        used[sequence_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_id))
    capacities = [_choose_cheapest_length(costs, tokens, tokens) for tokens in used]
    return [
        (sequence_id, capacities[sequence_id], offset)
        for sequence_id, offset in placements
    ]


def _pack_and_slice_ids(
    encoded: DataFrame, n_tokens: str, slice_expr: str, **options
) -> DataFrame:
    """Pack rows of size `n_tokens` and slice `ids` per `cut` with `slice_expr`. Both are SQL."""
    keyed = encoded.selectExpr(
        "*", "xxhash64(ids) AS content", f"{n_tokens} AS n_tokens"
    )
    placements = pack(keyed, also=["content"], **options)
    piece_struct = F.struct(*(name for name in placements.columns if name != "content"))
    join_key = F.struct("doc_id", "content").alias("name")
    grouped = placements.groupBy(
        join_key, F.pmod(F.shiftright("sequence_id", 32), F.lit(_CUT_LIST_COUNT))
    )
    copy_number = F.row_number().over(Window.partitionBy("name").orderBy("name"))
    deduplicated = (
        keyed.select(join_key, "ids").withColumn("copy", copy_number).where("copy = 1")
    )
    pieces = deduplicated.join(
        grouped.agg(F.collect_list(piece_struct).alias("cuts")).hint("merge"), "name"
    )
    sliced = pieces.selectExpr(
        f"inline(transform(cuts, cut -> struct(cut, {slice_expr} AS ids)))"
    )
    return sliced.select("cut.*", "ids")


def _with_id_lists(id_type: np.dtype, batches: Batches) -> Batches:
    for block in iter_blocks(batches, weigh=lambda batch: batch["n_tokens"]):
        ids = np.frombuffer(b"".join(block["ids"].to_pylist()), id_type).astype(
            np.int32
        )
        id_lists = pa.ListArray.from_arrays(
            np.append(0, block["n_tokens"].to_numpy()).cumsum(), ids
        )
        yield block.drop_columns("ids").append_column("ids", id_lists)


def _choose_cheapest_length(
    costs: Mapping[int, float], min_length: int, available_tokens: int
) -> int:
    """Return the length >= `min_length` with the lowest cost per token given `available_tokens`."""
    return min(
        (cost / min(n, available_tokens), n)
        for n, cost in costs.items()
        if n >= min_length
    )[1]


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Explode to one row per `copy`, so that duplicate rows are spread across all pools."""
    batches = row_counts.selectExpr(
        "*", f"explode(sequence(1L, copies, {_COPY_BATCH_SIZE}L)) AS low"
    )
    copy_numbers_expr = f"sequence(low, least(copies, low + {_COPY_BATCH_SIZE - 1}))"
    return batches.selectExpr(
        "* EXCEPT (copies, low)", f"explode({copy_numbers_expr}) AS copy"
    )


def _pack_pool(costs: Mapping[int, float], pool: pa.Table) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in pool.column_names if name != "n_tokens"
    ]
    pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
    local_ids, capacities, offsets = np.array(
        best_fit(pool["n_tokens"].to_pylist(), costs)
    ).T
    sequence_ids = pool["pool"].to_numpy() << 32 | local_ids
    placements = dict(zip(_PLACEMENT_COLUMNS, (sequence_ids, capacities, offsets)))
    return pa.table(placements | {name: pool[name] for name in pool.column_names[1:]})
