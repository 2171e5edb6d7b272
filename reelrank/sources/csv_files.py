"""Readers for input CSV files that resolve columns using each file's own header.

Spark's CSV source applies one header to a whole directory, which silently swaps the columns of a
file that orders them differently. To avoid this, files are read as text and every line is paired
with the header of its source file.

The readers here produce *records*: ``file_name``, ``header`` (the column names) and ``line``.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from reelrank.functions.text import (
    split_csv_line,
    parse_epoch_seconds,
    parse_id,
    parse_rating,
    unquote,
)
from reelrank.operators.relational import skew_aware_join
from reelrank.runtime import estimate_size_bytes, materialise, task_count
from reelrank.sources.filesystem import write_files

MAX_WHOLE_FILE_BYTES = 4 << 20

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_TASK_BYTES = 128 << 20


class Field(NamedTuple):
    """A CSV column definition. A line is rejected if a required field is missing or invalid."""

    header: str
    column: str
    parse: Callable[[Column], Column] | None = None
    required: bool = False


Layout = tuple[Field, ...]

RATINGS_CSV: Layout = (
    Field("userId", "user_id", parse_id, required=True),
    Field("movieId", "movie_id", parse_id, required=True),
    Field("rating", "rating", parse_rating, required=True),
    Field("timestamp", "rated_at", parse_epoch_seconds),
)
MOVIES_CSV: Layout = (
    Field("movieId", "movie_id", parse_id, required=True),
    Field("title", "title"),
    Field("genres", "genres"),
)
USERS_CSV: Layout = (
    Field("id", "user_id", parse_id, required=True),
    Field("name", "user_name", required=True),
)
REQUESTS_CSV: Layout = (
    Field("request_id", "request_id", parse_id, required=True),
    Field("user_name", "user_name"),
    Field("list_mode", "list_mode"),
    Field("requested_at", "requested_at", parse_epoch_seconds),
)


def read_records(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read records from a CSV file or a directory of CSV files.

    Small files are read whole, which avoids a separate scan for their headers. Large files are
    split across tasks.
    """
    is_small = col("_metadata.file_size") <= MAX_WHOLE_FILE_BYTES
    files = spark.read.text(path, wholetext=True)
    small_files = files.filter(is_small).select(
        "_metadata.file_name", col("value").alias("content")
    )
    # Coalesce to limit small output files: Spark packs only a few dozen input files into a task,
    # regardless of how small they are, and each task writes its own output files.
    n_bytes = estimate_size_bytes(files)
    n_tasks = max(task_count(spark), n_bytes // _TASK_BYTES)
    records = _lines_to_records(_split_files_into_lines(small_files.coalesce(n_tasks)))
    if n_bytes <= MAX_WHOLE_FILE_BYTES:
        return records
    large_file_lines = tag_text_lines(
        spark.read.text(path, lineSep="\n").filter(~is_small)
    )
    return (
        records
        if large_file_lines.isEmpty()
        else records.unionByName(with_headers(large_file_lines, layout))
    )


def tag_text_lines(text: DataFrame) -> DataFrame:
    """Tag each row of a batch or streaming text source with its source file and split offset."""
    return text.select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        _strip_carriage_return(col("value")).alias("line"),
    )


def with_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Convert the output of :func:`tag_text_lines`, which must be in scan order, into records.

    The first pass finds each file's header. The second filters it out by value, because line
    numbers depend on how the scan is split. Later lines identical to the header are ordinary
    records, so they are counted and added back. Headers that contain the required column names
    are counted in the first pass; any other header requires an extra pass.
    """
    line = col("line")
    has_required_columns = reduce(
        and_, (line.contains(f.header) for f in layout if f.required)
    )
    headers = materialise(
        lines.withColumn("line_no", monotonically_increasing_id())
        .filter(has_required_columns | (col("file_block_start") == 0))
        .groupBy("file_path", "file_name", when(has_required_columns, line))
        .agg(
            F.min(struct("file_block_start", "line_no", "line")).alias("earliest"),
            count_if(has_required_columns).alias("copies"),
        )
        .groupBy("file_path", "file_name")
        .agg(F.min(struct("earliest", "copies")).alias("first"))
        .select("file_path", "file_name", "first.earliest.line", "first.copies")
        .withColumn("header", _parse_header(line))
    )
    header_lookup = headers.select("file_path", "header", line.alias("header_line"))
    joined = skew_aware_join(lines, header_lookup, "file_path")
    data_lines = joined.filter(line != col("header_line"))
    header_counts = headers.drop("file_path")
    if not headers.filter(~has_required_columns).isEmpty():
        invalid_headers = joined.filter(
            (line == col("header_line")) & ~has_required_columns
        )
        invalid_counts = invalid_headers.groupBy(
            "file_path", "file_name", "header", "line"
        ).count()
        header_counts = header_counts.unionByName(
            invalid_counts.withColumnRenamed("count", "copies").drop("file_path")
        )
    repeated_headers = header_counts.filter(col("copies") > 1).select(
        "*", explode(sequence(lit(2), "copies"))
    )
    return _lines_to_records(data_lines).unionByName(
        _lines_to_records(repeated_headers)
    )


def parse_archive_records(archive: DataFrame) -> DataFrame:
    """Extract records from an archive table with ``file_id`` and ``content`` columns."""
    lines = _split_files_into_lines(_select_archived_files(archive))
    # Repartition by line rather than by file to avoid skew: one file may dominate the archive.
    return _lines_to_records(
        lines.repartition(task_count(archive.sparkSession), "file_name", "pos")
    )


def unpack_archive(archive: DataFrame, output_dir: str) -> str:
    """Write each archived ``content`` to ``<output_dir>/<file_id>.csv``, in parallel."""
    return write_files(
        _select_archived_files(archive).withColumnRenamed("file_name", "path"),
        output_dir,
    )


def archive_file_id() -> Column:
    """Extract ``file_id`` from the ``file_name`` of a record read from an archive table."""
    return substring_index("file_name", ".", 1).cast("long").alias("file_id")


def bind_fields(records: DataFrame, layout: Layout) -> DataFrame:
    """Extract one string column per field, named as in the header, and add ``has_header_width``.

    Empty and missing fields are null. Extra fields are ignored.
    """

    def extract_field(field: Field) -> Column:
        index = array_position("header", field.header).cast("int") - 1
        return get("fields", index).alias(field.header)

    split_df = records.withColumn("fields", split_csv_line(col("line")))
    has_header_width = (size("fields") == size("header")).alias("has_header_width")
    quoted_df = split_df.select(
        "file_name", "line", has_header_width, *map(extract_field, layout)
    )
    unquoted_cols = (unquote(col(field.header)).alias(field.header) for field in layout)
    return quoted_df.select(
        "file_name", "line", _with_pushdown_barrier("has_header_width", *unquoted_cols)
    )


def cast_fields(raw_df: DataFrame, layout: Layout, strict: bool = False) -> DataFrame:
    """Cast the layout's string columns to their target types; other columns pass through.

    Unparseable values become null, or fail the job if ``strict`` is set.
    """

    def cast_field(field: Field) -> Column:
        text = col(field.header)
        value = field.parse(text) if field.parse else text
        if strict:
            error_message = concat(lit(f"Unreadable {field.header}: "), text)
            value = when(text.isNotNull(), coalesce(value, raise_error(error_message)))
        return value.alias(field.column)

    headers = {field.header for field in layout}
    passthrough_cols = [name for name in raw_df.columns if name not in headers]
    return raw_df.select(
        *passthrough_cols, _with_pushdown_barrier(*map(cast_field, layout))
    )


def parse_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Parse records into typed columns, setting ``accepted`` if all required fields are valid.

    Only rejected records retain their ``line`` and raw field values (the ``field_text`` struct).
    """
    field_text = struct(*(field.header for field in layout))
    typed_df = cast_fields(
        bind_fields(records, layout).withColumn("field_text", field_text), layout
    )
    is_valid = reduce(
        and_, (isnotnull(field.column) for field in layout if field.required)
    )
    raw_cols = {name: when(~is_valid, col(name)) for name in ("line", "field_text")}
    return typed_df.withColumns({**raw_cols, "accepted": is_valid})


def read_csv(
    spark: SparkSession, path: str, layout: Layout, strict: bool = False
) -> DataFrame:
    """Read a CSV file or directory into a typed DataFrame with one row per record."""
    raw_df = bind_fields(read_records(spark, path, layout), layout)
    return cast_fields(raw_df, layout, strict).select(
        [field.column for field in layout]
    )


def _with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap columns in a generator so predicate pushdown does not repeat parsing in each filter."""
    return inline(array(struct(*columns)))


def _select_archived_files(archive: DataFrame) -> DataFrame:
    return archive.select(concat("file_id", lit(".csv")).alias("file_name"), "content")


def _split_files_into_lines(files: DataFrame) -> DataFrame:
    first_line = _strip_carriage_return(substring_index("content", "\n", 1))
    return (
        files.withColumn("header", _parse_header(first_line))
        .select("file_name", "header", posexplode(split("content", "\n")))
        .filter(col("pos") > 0)
        .withColumn("line", _strip_carriage_return(col("col")))
    )


def _lines_to_records(lines: DataFrame) -> DataFrame:
    return lines.filter(trim("line") != "").select("file_name", "header", "line")


def _parse_header(first_line: Column) -> Column:
    fields = split_csv_line(ltrim(first_line, lit(_BYTE_ORDER_MARK)))
    return transform(fields, lambda field: trim(unquote(field)))


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
