"""Versioned table storage with publish-on-success semantics.

A stored dataset lives in ``<root>/<name>/``.  Every refresh writes a new
version folder ``v<nanoseconds>-<id>/`` with Spark's Parquet writer.  Spark
writes the ``_SUCCESS`` marker only when the write job commits, so readers
take the newest version that carries the marker.  A refresh that fails part
way leaves a version without the marker, which readers never see: the last
good result stays readable, and publishing needs no rename.

Append tables, written by streaming file sinks, live in one folder whose
``_spark_metadata`` log lists the committed files.  Their schema, comment
and properties (such as the change capture switch) are kept as a small JSON
document in the folder.
"""

from __future__ import annotations

import json
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
PROPERTIES_FILE = "_table_properties.json"


class TableNotFoundError(LookupError):
    """No published version of a stored dataset exists."""


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if missing)."""
    fs, jpath = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def write_text_file(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small text document (schemas, properties, commits) through Hadoop FS.

    The text goes to a new file first, which then takes the place of the old one in
    one step, so that a stop at any moment leaves the old text or the new.  Without
    ``replace`` an existing file is an error.
    """
    fs, jpath = hadoop_path(spark, path)
    _, fresh = hadoop_path(spark, f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(fresh, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(fresh), fs.makeQualified(jpath), how)
    except Py4JJavaError as error:
        fs.delete(fresh, False)
        if fs.exists(jpath) and not replace:
            raise FileExistsError(path) from error
        raise


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def table_name(name: str, prefix: str = "") -> str:
    """``<prefix>_<name>``, or the bare name when there is no prefix."""
    return f"{prefix}_{name}" if prefix else name


def published_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Paths of all committed versions of a dataset, oldest first."""
    location = f"{root}/{name}"
    versions = [f"{location}/{v}" for v in list_dir(spark, location) if v.startswith("v")]
    return [v for v in versions if path_exists(spark, f"{v}/{SUCCESS_MARKER}")]


def published_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of a dataset, or None."""
    return next(reversed(published_versions(spark, root, name)), None)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published rows of a stored dataset."""
    path = published_version(spark, root, name)
    if path is None:
        raise TableNotFoundError(f"no published version of {name!r} under {root}")
    return spark.read.parquet(path)


def materialize_counted(df: DataFrame, root: str, name: str, prefix: str = "") -> tuple[DataFrame, int]:
    """:func:`materialize`, also returning the number of rows written.

    The count is observed during the write itself, so it costs no extra job.
    """
    observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
    stored = materialize(df.observe(observation, F.count(F.lit(1)).alias("rows")), root, name, prefix)
    return stored, int(observation.get["rows"])


def materialize(df: DataFrame, root: str, name: str, prefix: str = "") -> DataFrame:
    """Store ``df`` as a new version of ``<prefix>_<name>`` and publish it.

    The write runs as one Spark job; only when it commits does the version
    become visible.  If the job fails (for instance because a fail rule fired
    inside the plan) the exception propagates and the previous version stays
    the published one.  Returns the published rows.
    """
    spark = df.sparkSession
    full_name = table_name(name, prefix)
    publish(spark, [write_version(df, root, full_name)])
    return read_table(spark, root, full_name)


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write a version that no reader sees before :func:`publish`; its path."""
    path = f"{root}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    return path


def publish(spark: SparkSession, versions: list[str]) -> None:
    """Make completely written versions visible, one right after another."""
    for path in versions:
        write_text_file(spark, f"{path}/{SUCCESS_MARKER}", "")


def ddl_columns(schema: StructType) -> str:
    """Column list of a flat schema in Spark SQL DDL."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    catalog_name: str | None = None,
) -> str:
    """Create an empty typed append table at ``location`` if it is missing.

    Append tables are written by streaming file sinks, which commit each
    micro-batch exactly once.  The schema, comment and properties are kept
    in a small JSON document in the folder, so they survive the session.
    With ``catalog_name`` (``namespace.table``) the namespace and table are
    also declared in the session catalog.  Safe to repeat on every run.
    """
    props = table_properties(spark, location)
    if "schema" not in props:
        fs, jpath = hadoop_path(spark, location)
        fs.mkdirs(jpath)
        props["schema"] = schema.json()
    if comment is not None:
        props["comment"] = comment
    props.update({k: str(v) for k, v in (properties or {}).items()})
    write_text_file(spark, f"{location}/{PROPERTIES_FILE}", json.dumps(props, sort_keys=True))
    if catalog_name:
        namespace = catalog_name.rsplit(".", 1)[0]
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        escaped = (comment or "").replace("\\", "\\\\").replace("'", "\\'")
        clause = f" COMMENT '{escaped}'" if comment else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {catalog_name} ({ddl_columns(schema)}) USING parquet "
            f"LOCATION '{location}'{clause}"
        )
    return location


def table_schema(spark: SparkSession, location: str) -> StructType:
    props = table_properties(spark, location)
    if "schema" not in props:
        raise TableNotFoundError(f"no table at {location}")
    return StructType.fromJson(json.loads(props["schema"]))


def read_append_table(spark: SparkSession, location: str) -> DataFrame:
    """The committed rows of an append table (uncommitted files are skipped)."""
    return spark.read.schema(table_schema(spark, location)).parquet(location)


def table_properties(spark: SparkSession, location: str) -> dict[str, str]:
    text = read_text_file(spark, f"{location}/{PROPERTIES_FILE}")
    return json.loads(text) if text else {}


def set_table_properties(
    spark: SparkSession, location: str, props: dict[str, str], catalog_name: str | None = None
) -> None:
    """Merge ``props`` into the table's stored properties (and the catalog's)."""
    merged = {**table_properties(spark, location), **{k: str(v) for k, v in props.items()}}
    write_text_file(spark, f"{location}/{PROPERTIES_FILE}", json.dumps(merged, sort_keys=True))
    if catalog_name:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {catalog_name} SET TBLPROPERTIES ({pairs})")


def switch_on_capture(spark: SparkSession, root: str, name: str) -> None:
    """Make the changes of a stored dataset readable from its present version on."""
    since = published_version(spark, root, name)
    if since is None:
        raise TableNotFoundError(f"no published version of {name!r} under {root}")
    set_table_properties(spark, f"{root}/{name}", {"change_capture.enabled": "true", "change_capture.since": since.rsplit("/", 1)[1]})


def captured_states(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a dataset when capture was switched on, and its present ones."""
    since = table_properties(spark, f"{root}/{name}").get("change_capture.since")
    if since is None:
        raise TableNotFoundError(f"change capture is off for {name!r} under {root}")
    return spark.read.parquet(f"{root}/{name}/{since}"), read_table(spark, root, name)
