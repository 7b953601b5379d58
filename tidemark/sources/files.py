"""Landed files: listings, headers and CSV loads bound by header name.

Spark's CSV reader binds columns by position, so a file whose header
reorders or adds columns would silently shift values.  Here every file's
header is read first (one Spark job that opens each file for its first line), files are
grouped by header, each group is read with a schema made from its own
header, and the groups are stacked by column name.  Only the distinct
headers and the file paths (which Spark's file index holds on the driver
anyway) reach the driver.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Bytes that are read of a file at once to find the end of its first line.
HEADER_BYTES = 1 << 12

# CSV dialect of landed files: comma separated, RFC 4180 quoting (a quote
# inside a quoted field is doubled), empty fields are NULL, blanks are kept.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path``, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def literal_path(path: str) -> str:
    """``path`` as Spark's readers take it: characters of file patterns stand for themselves."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Share the paths that readers and streams are given out among a few tasks for each core.

    Spark looks up each path of a long list in a task of its own, which takes
    far longer than the lookup.  Streams look up the files of every micro-batch, so
    they need this until they stop.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def relative_path(col: Column, root_uri: str) -> Column:
    """A file path relative to ``root_uri``, starting with ``/``."""
    return F.when(col.startswith(root_uri + "/"), F.substring(col, len(root_uri) + 1, 1 << 30)).otherwise(col)


def source_path() -> Column:
    """The file each row comes from, under its plain name.

    Spark reports it as a URI, with blanks and other characters encoded.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def file_manifest(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """One row per file under ``root`` (recursively) whose name matches ``glob``:
    path relative to the root, size in bytes and modification time.

    File contents are never read: only listing metadata is selected.
    """
    root_uri = qualified(spark, root)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        relative_path(F.col("path"), root_uri).alias("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
    )


def file_headers(spark: SparkSession, files: Sequence[str] | str, glob: str = "*.csv") -> DataFrame:
    """The first line of every file that has one: ``file_path``, ``header``, ``modified_at``.

    ``files`` is a list of file paths, or a folder searched recursively for
    ``glob``.  Tasks read each file up to its first line break only, however large
    it is.  Where the storage is one that only Spark can open, the files are
    read as text instead.
    """
    reader = spark.read.format("binaryFile")
    if isinstance(files, str):
        listed = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(literal_path(files))
    else:
        with grouped_listing(spark):
            listed = reader.load([literal_path(f) for f in files])
    root = qualified(spark, files if isinstance(files, str) else files[0])
    if not python_opens(root):
        return _headers_from_text(spark, files, glob)
    return listed_headers(listed)


def listed_headers(files: DataFrame) -> DataFrame:
    """:func:`file_headers` of files that are listed already, as rows with ``path`` and ``modificationTime``.

    Only for storage that Python can open.
    """
    # Only the listing is read, not the content.
    listed = files.select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"))
    return listed.mapInArrow(_first_lines, "file_path string, modified_at timestamp, header string")


def _open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The storage that holds a path, and the path there.  Raises a ValueError for unknown kinds."""
    scheme, _, rest = path.partition(":")
    host, slash, inner = rest[2:].partition("/") if rest.startswith("//") else ("", "", rest)
    storage, base = fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{host}/")
    return storage, base.rstrip("/") + slash + inner


def python_opens(path: str) -> bool:
    """Whether Python can read the storage that holds a path."""
    try:
        _open_storage(path)
    except (ValueError, OSError):
        return False
    return True


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers: list[str | None] = []
        for path in batch.column("file_path").to_pylist():
            storage, inner = _open_storage(path)
            start = b""
            with storage.open_input_stream(inner, compression=None) as file:
                while b"\n" not in start and (more := file.read(HEADER_BYTES)):
                    start += more
            line = start.partition(b"\n")[0].decode("utf-8", "replace")
            headers.append(line.removesuffix("\r") if start else None)
        full = pa.RecordBatch.from_arrays([*batch.columns, pa.array(headers, pa.string())], names=["file_path", "modified_at", "header"])
        yield full.filter(full.column("header").is_valid())


def _headers_from_text(spark: SparkSession, files: Sequence[str] | str, glob: str) -> DataFrame:
    """The first lines found by reading all text.

    The first line of a file is the first row of the split that starts at offset 0;
    rows keep their file order inside a split, so the smallest row id among those
    rows is the header.
    """
    reader = spark.read.option("lineSep", "\n")
    if isinstance(files, str):
        lines = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(literal_path(files))
    else:
        with grouped_listing(spark):
            lines = reader.text([literal_path(f) for f in files])
    first_split = lines.select(
        source_path().alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.regexp_replace("value", "\r$", "").alias("value"),
        F.monotonically_increasing_id().alias("_row"),
    ).filter(F.col("_start") == 0)
    return first_split.groupBy("file_path", "modified_at").agg(F.min_by("value", "_row").alias("header"))


def parse_header(header: str) -> list[str]:
    """Column names of a CSV header line (quoted names allowed)."""
    return next(csv.reader([header])) if header else []


def read_csv_by_header(
    spark: SparkSession,
    files_by_header: dict[str, list[str]],
    columns: Sequence[str],
    root_uri: str | None = None,
    source_column: str | None = "source_file",
) -> DataFrame:
    """Read groups of CSV files that share a header, bound by column name.

    ``columns`` is the output schema (all strings).  A file lacking a column
    gives NULL there.  Header columns outside ``columns`` are kept in the
    ``_extras`` map column (name -> text), for policies that rescue them.
    """
    parts = []
    for header, paths in files_by_header.items():
        names = parse_header(header)
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        with grouped_listing(spark):
            df = spark.read.schema(schema).options(**CSV_OPTIONS).csv([literal_path(p) for p in paths])
        cols = [(F.col(f"`{c}`") if c in names else F.lit(None).cast("string")).alias(c) for c in columns]
        if source_column:
            path = source_path()
            cols.append((relative_path(path, root_uri) if root_uri else path).alias(source_column))
        parts.append(df.select(*cols, *_extras_map(names, columns)))
    if not parts:
        empty = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        if source_column:
            empty = empty.add(source_column, T.StringType())
        return spark.createDataFrame([], empty.add("_extras", T.MapType(T.StringType(), T.StringType())))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _extras_map(names: Sequence[str], columns: Sequence[str]) -> list[Column]:
    extras = [n for n in names if n not in columns]
    pairs: list[Column] = []
    for n in extras:
        pairs += [F.lit(n), F.col(f"`{n}`")]
    value = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    return [value.alias("_extras")]


def group_by_header(rows: Iterable) -> dict[str, list[str]]:
    groups: dict[str, list[str]] = {}
    for r in rows:
        groups.setdefault(r["header"], []).append(r["file_path"])
    return groups


def first_seen_columns(headers: Iterable) -> list[str]:
    """Header columns in first-seen order over files sorted by modification
    time, ties by path."""
    seen: list[str] = []
    for row in sorted(headers, key=lambda r: (r["modified_at"], r["file_path"])):
        for name in parse_header(row["header"]):
            if name not in seen:
                seen.append(name)
    return seen


# Commas outside double quotes separate header fields.
_FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def header_fields(header: str | Column) -> Column:
    """A CSV header line split into column names (quotes removed)."""
    c = F.col(header) if isinstance(header, str) else header
    return F.transform(
        F.split(c, _FIELD_SEPARATOR),
        lambda x: F.regexp_replace(F.regexp_replace(x, '^"|"$', ""), '""', '"'),
    )


def header_columns_in_order(headers: DataFrame) -> DataFrame:
    """Every header column once, in first-seen order over files visited by
    modification time (ties by path): ``column_name``, ``position`` (from 1)
    and ``first_file``.  The first file's columns come first in header order;
    each later new column is appended in its own header's order, and
    reordered headers add nothing.

    The numbering window runs over the distinct column names only, which
    the number of header fields bounds.
    """
    names = headers.select(
        "file_path", "modified_at", F.posexplode(header_fields("header")).alias("pos", "column_name")
    )
    first = names.groupBy("column_name").agg(F.min(F.struct("modified_at", "file_path", "pos")).alias("_first"))
    return first.select(
        "column_name",
        F.row_number().over(Window.orderBy("_first")).cast("int").alias("position"),
        F.col("_first.file_path").alias("first_file"),
    )


def csv_load(
    spark: SparkSession,
    root: str,
    glob: str = "*.csv",
    source_column: str = "source_file",
    schema: T.StructType | None = None,
) -> DataFrame:
    """One-shot load of every CSV file under ``root`` into one table.

    Values are bound to columns by header name.  Without ``schema`` the
    columns are the union of all header names in first-seen order, all
    strings; with it, the schema's columns in its order and types (text that
    does not parse becomes NULL).  A file lacking a column gives NULL there.
    The file each row came from (relative to ``root``) is added.
    """
    root_uri = qualified(spark, root)
    # One row per file; Spark's own file listing holds as much on the driver.
    headers = file_headers(spark, root, glob).collect()
    columns = first_seen_columns(headers) if schema is None else schema.fieldNames()
    groups = group_by_header(headers)
    rows = read_csv_by_header(spark, groups, columns, root_uri, source_column).drop("_extras")
    if schema is None:
        return rows
    typed = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return rows.select(*typed, *([source_column] if source_column else []))
