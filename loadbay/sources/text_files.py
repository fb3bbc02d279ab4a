"""Read directories of text logs and print files as command feed rows."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from loadbay.operators.grouping import first_by, aggregate_by_key
from loadbay.operators.joins import join_dimension
from loadbay.operators.ordering import explode_sequence
from loadbay.sources.scratch import materialize

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_log_lines(
    reader: DataFrameReader | DataStreamReader, directory: str
) -> DataFrame:
    """Recursively read log lines with their file name and modification time (batch or stream)."""
    return reader.text(directory, recursiveFileLookup=True).selectExpr(
        "substring_index(_metadata.file_path, '/', -2) AS source_name",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS received_dttm",
        "value AS payload",
        "_metadata.file_block_start AS split_start",
    )


def log_lines_to_feed(lines: DataFrame) -> DataFrame:
    """Convert the output of `read_log_lines` to feed rows with a deterministic feed_id.

    The ID hashes the log's name and first line, the payload and its occurrence number. IDs are
    therefore stable when a log grows or is read in different splits, and change when a new log
    reuses the name.
    """
    log_key = ["source_name", "received_dttm"]
    with_position = lines.selectExpr(
        "*", "struct(split_start, monotonically_increasing_id()) AS place"
    )
    first_line_hashes = materialize(
        first_by(with_position, log_key, "place", ["xxhash64(payload) AS head"])
    )
    line_counts = aggregate_by_key(lines, [*log_key, "payload"], "count(*) AS repeats")
    joined = join_dimension(
        line_counts, first_line_hashes, log_key, "inner", ["payload"]
    )
    feed_id_expr = "xxhash64(source_name, head, payload, repeat) AS feed_id"
    numbered = explode_sequence(joined, "repeat", "repeats")
    return numbered.selectExpr(feed_id_expr, "'LINE' AS channel", *log_key, "payload")


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, directory: str
) -> DataFrame:
    """Recursively read all non-hidden, non-empty files as binary (batch or stream)."""
    files = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(directory, recursiveFileLookup=True)
    )
    return files.where("length > 0").drop("length")


def list_file_uris(files: DataFrame) -> DataFrame:
    """Return the `uri` of each of the DataFrame's input files, avoiding a Py4J call per file."""
    spark = files.sparkSession
    scala_runtime = getattr(spark._jvm, "scala.runtime.ScalaRunTime")
    uris = scala_runtime.genericWrapArray(files._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def build_spool_feed(files: DataFrame, file_uris: DataFrame) -> DataFrame:
    """Convert the output of `read_whole_files` to spool feed rows, including empty files.

    Empty files appear only in `file_uris`. A file's parent directory names its print queue.
    """

    def normalize_path(path_expr: str) -> str:
        return f"regexp_replace({path_expr}, '^([^:/]+):/+', '$1:/') AS path"

    all_paths = file_uris.selectExpr(
        normalize_path("url_decode(replace(uri, '+', '%2B'))")
    )
    empty_files = all_paths.join(
        files.selectExpr(normalize_path("path")), "path", "left_anti"
    )
    return files.union(empty_files.selectExpr("path", "NULL", "X''")).selectExpr(
        "xxhash64(substring_index(path, '/', -2), modificationTime) AS feed_id",
        "'SPOOL' AS channel",
        "split_part(path, '/', -2) AS source_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS received_dttm",
        "CAST(content AS STRING) AS payload",
    )
