"""Read and write sharded WARC archives. Output bytes depend only on the input pages and options.

The first pass collects only keys, sizes and digests, which Spark uses to identify revisits
(duplicate payloads) and range-partition the URLs into evenly sized shards. The second pass
compresses each response map-side, so payloads are shuffled only once, in compressed form.

Each task writes its shard in key order and rolls over to a new file whenever the compressed size
would exceed the limit. Files have temporary names until complete, and are committed only once
listed in the manifest, which is published last. A retried task produces identical files.
"""

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.llm import warc_records
from loadbay.llm.blocks import BLOCK_BYTES, Batches, iter_blocks, iter_records, to_batch
from loadbay.llm.corpus import checkpoint, freeing_shuffles, broadcast_object
from loadbay.llm.warc_records import Capture
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import skew_join
from loadbay.operators.ordering import explode_sequence
from loadbay.operators.sizing import MIN_BYTES_PER_TASK, repartition_small_input
from loadbay.sources.folders import Folder

MANIFEST = "manifest.parquet"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# These three limits cap the size of the key sample used to choose shard boundaries.
MAX_SHARDS = 2**13
SAMPLES_PER_SHARD = 32
URL_SORT_KEY_BYTES = 256

_HEADER_BYTES = 600
_READ_BYTES = 2**15

_MEMBER_SCHEMA = pa.schema(
    {"shard": "int32", "key": "binary", "is_revisit": "bool", "member": "binary"}
)
_MANIFEST_SCHEMA = pa.schema(
    {"file": "string", "file_bytes": "int64", "sha256": "string"}
    | {"responses": "int64", "revisits": "int64"}
)
_RECORD_SCHEMA = pa.schema(
    {"file": "string", "offset": "int64", "length": "int64", "record_type": "string"}
    | {"record_id": "string", "page_id": "int64", "url": "string", "date": "string"}
    | {
        "payload_bytes": "int64",
        "payload_digest": "string",
        "refers_to_record": "string",
    }
    | {"payload": "binary"}
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Shard and file size settings. They are cluster-independent to keep the output reproducible.

    Each shard holds about `shard_bytes` of uncompressed records, or less if that would produce
    fewer than `fewest_shards` shards. Each file holds at most `file_bytes` after compression, unless
    a single record exceeds that limit.
    """

    file_bytes: int = 10**9
    shard_bytes: int = 8 * 2**30
    fewest_shards: int = 64
    prefix: str = "pages"

    def shards(self, total_bytes: int) -> int:
        """Return the number of shards for `total_bytes` of uncompressed records."""
        min_shards = min(self.fewest_shards, total_bytes // MIN_BYTES_PER_TASK)
        return min(
            max(math.ceil(total_bytes / self.shard_bytes), min_shards, 1), MAX_SHARDS
        )


class _Member(NamedTuple):
    shard: int
    key: bytes
    is_revisit: bool
    data: bytes


def write_warc(
    pages_df: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 0,
    date_column: str | None = None,
) -> DataFrame:
    """Write rows of `page_id`, `url` and `html` to a WARC archive at `path` and return its manifest.

    Each row becomes one record, ordered by URL and ID. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the smallest ID becomes the response and the
    rest become revisits. Null IDs sort last and ties are broken by URL. A duplicate row becomes a
    revisit of its first copy.

    Null `html` is written as an empty payload, and large payloads are never truncated. A missing URL
    is written as "about:blank", and characters invalid in a URI are percent-encoded. Records with no
    timestamp in `date_column` default to the Unix epoch. Other columns are ignored, and empty input
    produces no WARC files.

    Raises `FileExistsError` if the folder already has a manifest. Partial output from an interrupted
    run is completed.
    """
    spark = pages_df.sparkSession
    folder = Folder(spark, path)
    if MANIFEST in folder.names():
        raise FileExistsError(f"{path} already holds an archive")
    captures_df = _build_captures(pages_df, date_column)
    plan_df = checkpoint(_plan_records(captures_df, min_revisit_bytes))
    boundaries = broadcast_object(pages_df, _compute_shard_boundaries(plan_df, layout))

    metadata_cols = ("page_id", "url", "date")
    schema = from_arrow_schema(_MEMBER_SCHEMA)
    responses_df = captures_df.selectExpr(
        f"{_numbered_key_sql('key', '1')} AS key", *metadata_cols, "content", "payload"
    )
    revisits_df = plan_df.where("is_revisit").select(
        "key", *metadata_cols, "original", "payload_bytes", "sha1"
    )
    manifest_df = (
        responses_df.mapInArrow(
            partial(_compress_responses, boundaries, min_revisit_bytes), schema
        )
        .union(revisits_df.mapInArrow(partial(_compress_revisits, boundaries), schema))
        .repartitionById(len(boundaries.value) + 1, "shard")
        .sortWithinPartitions("key", F.desc("is_revisit"))
        .mapInArrow(
            partial(_write_shard, folder.uri, layout),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )
    temp_name = folder.new_name("_manifest")
    with freeing_shuffles(spark):
        manifest_df.hint("rebalance").write.parquet(folder / temp_name)
    folder.publish(temp_name, MANIFEST)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: one row per `file`, with `file_bytes`, `sha256`, `responses` and `revisits`."""
    return spark.read.parquet(f"{path}/{MANIFEST}")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all response and revisit records from the files listed in the manifest.

    Returns `file`, `offset` and `length`, plus the fields of `warc_records.Record`. All digests are
    verified even when `payloads` is false, and a corrupt file fails the read.
    """
    files_df = read_manifest(spark, path).select("file", "sha256")
    read_files = partial(_read_files, Folder(spark, path).uri, payloads)
    return files_df.repartition(max(files_df.count(), 1)).mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join revisits from `read_warc` to their responses to fill in `payload` and `refers_to` (page ID)."""
    records_df = checkpoint(records_df)
    responses_df = records_df.where("record_type = 'response'")
    revisits_df = records_df.where("record_type = 'revisit'").drop("payload")
    originals_df = responses_df.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload"
    )
    resolved_df = skew_join(
        revisits_df, originals_df, ["refers_to_record"], ["record_id"]
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _build_captures(pages_df: DataFrame, date_column: str | None) -> DataFrame:
    """Normalize pages, adding a `content` digest and a sort `key` shared only by identical rows."""
    fetched_at = F.col(date_column) if date_column else F.lit(None)
    input_df = pages_df.select(
        "page_id", "url", "html", fetched_at.cast("timestamp").alias("fetched")
    )
    utc_sql = (
        "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(fetched))"
    )
    normalized_df = repartition_small_input(input_df).selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(coalesce(url, '')) AS url",
        f"coalesce(replace(string({utc_sql}), ' ', 'T') || 'Z', '{UNKNOWN_DATE}') AS date",
        "coalesce(binary(html), X'') AS payload",
    )
    key_sql = f"""concat(
        substr(binary(url), 1, {URL_SORT_KEY_BYTES}), X'00',
        coalesce(X'00' || {_big_endian_sql("page_id ^ shiftleft(1L, 63)")}, X'01'),
        substr(unhex(sha2(content || binary(date || url), 256)), 1, 16))"""
    # Deduplicate on SHA-256, since the SHA-1 used in WARC headers is vulnerable to collisions.
    hashed_df = normalized_df.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    return hashed_df.selectExpr("*", f"{key_sql} AS key")


def _big_endian_sql(int_sql: str) -> str:
    return f"unhex(lpad(hex({int_sql}), 16, '0'))"


def _numbered_key_sql(key_sql: str, copy_number_sql: str) -> str:
    return f"{key_sql} || {_big_endian_sql(copy_number_sql)}"


def _plan_records(captures_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one metadata row per record, with `is_revisit`, `original` and `weight` (estimated bytes)."""
    metadata_df = captures_df.selectExpr(
        "* EXCEPT (payload)",
        "length(payload) AS payload_bytes",
        "unhex(sha1(payload)) AS sha1",
    )
    distinct_df = checkpoint(
        aggregate_by_key(metadata_df, metadata_df.columns, "count(*) AS copies")
    )
    original_sql = f"""min_by(struct({_numbered_key_sql("key", "1")} AS key, page_id, url, date),
                       struct(page_id IS NULL, page_id, key)) AS original"""
    eligible_df = distinct_df.where(F.col("payload_bytes") >= min_revisit_bytes)
    duplicates_df = aggregate_by_key(
        eligible_df, ["content"], original_sql, "sum(copies) AS uses"
    ).where("uses > 1")
    joined_df = skew_join(distinct_df, duplicates_df, ["content"], ["key"])
    return (
        explode_sequence(joined_df, "copy", "copies")
        .withColumn("key", F.expr(_numbered_key_sql("key", "copy")))
        .withColumn("is_revisit", F.expr("(key != original.key) IS TRUE"))
        .withColumn(
            "weight", F.expr(f"{_HEADER_BYTES}L + IF(is_revisit, 0, payload_bytes)")
        )
        .drop("content", "copies", "copy", "uses")
    )


def _compute_shard_boundaries(plan_df: DataFrame, layout: ArchiveLayout) -> list[bytes]:
    """Return the start key of each shard after the first, using a deterministic hash-based sample."""
    total_bytes = plan_df.agg(F.sum("weight")).first()[0] or 0
    if (num_shards := layout.shards(total_bytes)) == 1:
        return []
    stride = math.ceil(total_bytes / (num_shards * SAMPLES_PER_SHARD))
    sample_df = plan_df.where(f"pmod(xxhash64(key), {stride}) < weight").select(
        "key", "weight"
    )
    sample = sorted(
        (bytes(key), max(weight, stride)) for key, weight in sample_df.collect()
    )
    cum_weights = np.cumsum([0, *map(itemgetter(1), sample)])
    boundary_indices = np.searchsorted(
        cum_weights, np.arange(1, num_shards) * (cum_weights[-1] / num_shards)
    )
    return [sample[i][0] for i in np.unique(boundary_indices) if i < len(sample)]


def _compress_responses(
    cuts: Broadcast, min_revisit_bytes: int, batches: Batches
) -> Batches:
    """Compress each page as a response, skipping revisits of another page in the same block."""

    def sort_key(page: tuple) -> tuple:
        key, page_id, *_ = page
        return page_id is None, page_id or 0, key

    for block in iter_blocks(
        batches, weigh=lambda batch: pc.binary_length(batch["payload"])
    ):
        seen_hashes, rows = set(), []
        for key, *metadata, content_hash, payload in sorted(
            iter_records([block]), key=sort_key
        ):
            if content_hash not in seen_hashes:
                member = warc_records.response(Capture(key, *metadata), payload)
                rows.append((bisect_right(cuts.value, key), key, False, member))
            if len(payload) >= min_revisit_bytes:
                seen_hashes.add(content_hash)
        yield to_batch(rows, _MEMBER_SCHEMA)


def _compress_revisits(cuts: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for key, *metadata, original, payload_bytes, sha1 in iter_records([batch]):
            captures = Capture(key, *metadata), Capture(**original)
            member = warc_records.revisit(*captures, payload_bytes, sha1)
            rows.append((bisect_right(cuts.value, key), key, True, member))
        yield to_batch(rows, _MEMBER_SCHEMA)


def _write_shard(folder: str, layout: ArchiveLayout, batches: Batches) -> Batches:
    """Write one shard. If a key has both a revisit and a response, the revisit sorts first and is kept."""
    members = map(_Member._make, iter_records(batches))
    deduplicated = (
        next(key_group) for _, key_group in groupby(members, attrgetter("key"))
    )
    for (stem, warcinfo), file_group in groupby(
        _assign_members_to_files(deduplicated, layout), itemgetter(0)
    ):
        yield to_batch(
            [_write_file(folder, stem, warcinfo, map(itemgetter(1), file_group))],
            _MANIFEST_SCHEMA,
        )


def _assign_members_to_files(
    members: Iterable[_Member], layout: ArchiveLayout
) -> Iterator[tuple[tuple, _Member]]:
    """Yield ((file stem, warcinfo record), member), rolling over to a new file at the size limit."""
    file_index, remaining_bytes = 0, 0
    for member in members:
        if len(member.data) > remaining_bytes:
            stem = f"{layout.prefix}-{member.shard:05d}-{file_index:05d}"
            warcinfo = warc_records.warcinfo(stem + member.key.hex(), UNKNOWN_DATE)
            file_index = file_index + 1
            remaining_bytes = layout.file_bytes - len(warcinfo)
        remaining_bytes -= len(member.data)
        yield (stem, warcinfo), member


def _write_file(
    folder: str, stem: str, warcinfo: bytes, members: Iterable[_Member]
) -> tuple:
    """Write to a temporary file, rename it using its content hash, and return its manifest row."""
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    temp_path = f"{root}/_{stem}-{uuid4().hex}.open"
    digest = hashlib.sha256(warcinfo)
    counts = [0, 0]
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_BYTES
    ) as stream:
        size = stream.write(warcinfo)
        for member in members:
            size += stream.write(member.data)
            digest.update(member.data)
            counts[member.is_revisit] += 1
    name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    if fs.get_file_info(f"{root}/{name}").type == FileType.NotFound:
        fs.move(temp_path, f"{root}/{name}")
    else:
        fs.delete_file(temp_path)
    return name, size, digest.hexdigest(), *counts


def _read_files(folder: str, payloads: bool, batches: Batches) -> Batches:
    buffer, buffer_bytes = [], 0
    for *metadata, payload in chain.from_iterable(
        _read_file(folder, *f) for f in iter_records(batches)
    ):
        buffer.append((*metadata, payload if payloads else None))
        if (
            buffer_bytes := buffer_bytes + _HEADER_BYTES + len(payload or b"")
        ) > BLOCK_BYTES:
            yield to_batch(buffer, _RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield to_batch(buffer, _RECORD_SCHEMA)


def _read_file(folder: str, name: str, expected_sha256: str) -> Iterator[tuple]:
    (fs, root), digest = _resolve_filesystem(folder), hashlib.sha256()

    def read_chunks() -> Iterator[bytes]:
        with fs.open_input_stream(f"{root}/{name}", None, BLOCK_BYTES) as stream:
            while chunk := stream.read(_READ_BYTES):
                digest.update(chunk)
                yield chunk

    for offset, length, content in warc_records.members(read_chunks()):
        if record := warc_records.parse(content):
            yield name, offset, length, *record
    if digest.hexdigest() != expected_sha256:
        raise ValueError(f"{name} is not the file that the manifest describes")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
