"""Arrow helpers for processing a partition in blocks to bound task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 4 * 2**20

# Per-row overhead added to the text size; caps the row count of a block of empty texts.
ROW_BYTES = 64


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    weigh: Callable[[pa.RecordBatch], pa.Array] = lambda batch: pc.binary_length(
        batch["text"]
    ),
) -> Batches:
    """Rebatch rows into blocks of at most `block_bytes`; an oversized row gets its own block."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        start = 0
        for index, row_size in enumerate(weigh(batch).to_pylist()):
            if row_size + ROW_BYTES > remaining_bytes and remaining_bytes < block_bytes:
                yield pa.concat_batches([*buffered, batch[start:index]])
                buffered = []
                remaining_bytes = block_bytes
                start = index
            remaining_bytes -= row_size + ROW_BYTES
        buffered.append(batch[start:])
    if remaining_bytes < block_bytes:
        yield pa.concat_batches(buffered)


def numbered_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Enumerate the blocks from `iter_blocks` with ids that are unique within the stage."""
    return enumerate(
        iter_blocks(batches, block_bytes), TaskContext.get().partitionId() << 32
    )


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting them to Python objects in small slices."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from zip(
                *(column.to_pylist() for column in batch[start : start + 64].columns)
            )


def to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to a record batch with the given schema."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def with_columns(
    block: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Drop the block's `text` column and append the given columns."""
    passthrough_columns = {
        name: block[name] for name in block.schema.names if name != "text"
    }
    return pa.record_batch(passthrough_columns | columns)


def group_into_lists(
    keys: np.ndarray, /, **columns: np.ndarray | pa.Array
) -> tuple[np.ndarray, dict]:
    """Group consecutive equal `keys`; return start offsets and columns with one list per group."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    offsets = np.append(starts, len(keys))
    return starts, {
        name: pa.ListArray.from_arrays(offsets, c) for name, c in columns.items()
    }


def to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap the values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def sparse_batch(schema: pa.Schema, length: int, **columns: object) -> pa.RecordBatch:
    """Build a batch of `length` rows, repeating scalars and filling missing columns with nulls."""

    def build_column(field: pa.Field) -> pa.Array:
        if isinstance(value := columns.get(field.name), (np.ndarray, pa.Array)):
            return pa.array(value).cast(field.type)
        return pa.repeat(pa.scalar(value, field.type), length)

    return pa.record_batch(list(map(build_column, schema)), schema)


def iter_array_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Yield rows as Python values, keeping list columns as Arrow arrays."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield [
                cell.values if isinstance(cell, pa.ListScalar) else cell.as_py()
                for cell in row
            ]
