"""Reading inputs and publishing tables.

A published table is a folder. Every write goes to a new version folder inside it, which
readers see only once it is written, validated and listed in ``_published``; readers that
run meanwhile keep the files they began with, and a write that fails changes nothing.

A table replaced by slices (the booking table by academic year, the fact table by source)
has one folder per slice in each version. A version lists the folders of all slices that
make up the table, its own and those it took over from the version before. So several slices
are replaced at once or not at all, and no data is written twice. Only one job may publish a
table at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from memberpulse.schemas import INPUT_SCHEMAS, select_list

# File in a version folder that lists the folder of every slice.
SLICES_FILE = "_slices.json"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table ``<source_dir>/<name>.parquet`` cast to its declared schema."""
    path = table_path(source_dir, name).replace("`", "``")
    return spark.sql(f"SELECT {select_list(INPUT_SCHEMAS[name])} FROM parquet.`{path}`")


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of published or staged rows with its declared schema, without inferring one."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _listed_versions(spark: SparkSession, path: str):
    """The file system of ``path``, the folder that lists its published versions, and their names in order."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_published")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return files, folder, sorted(names)


def publish_version(spark: SparkSession, path: str, version_path: str) -> None:
    """Make the finished folder ``version_path``, inside ``path``, what readers of ``path`` see.

    The data is neither copied nor moved. An empty file named after the version, with a
    running number in front, is all that is written.
    """
    files, folder, names = _listed_versions(spark, path)
    number = int(names[-1].split(".", 1)[0]) + 1 if names else 1
    marker = f"{number:012d}.{version_path.rstrip('/').rsplit('/', 1)[1]}"
    files.mkdirs(folder)
    files.createNewFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, marker))


def published_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest published version of ``path``."""
    names = _listed_versions(spark, path)[2]
    if not names:
        raise FileNotFoundError(f"nothing is published at {path}")
    return f"{path.rstrip('/')}/{names[-1].split('.', 1)[1]}"


def _slice_name(value: str | None) -> str:
    """A slice's name in paths; keeps ``''`` and NULL apart."""
    return "null" if value is None else f"is {value}"


def stage_slices(df: DataFrame, path: str, column: str) -> str:
    """Write ``df`` as a new version of the table at ``path``, a folder per value of ``column``."""
    version = f"{path.rstrip('/')}/version-{uuid.uuid4().hex}"
    name = f"IF(`{column}` IS NULL, 'null', concat('is ', `{column}`)) AS slice"
    df.selectExpr("*", name).write.partitionBy("slice").parquet(version)
    return version


def _written_slices(spark: SparkSession, version: str) -> dict[str, str]:
    """Folder by name of the slices written in ``version``, relative to the table's folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory()]
    parent = version.rstrip("/").rsplit("/", 1)[1]
    return {
        re.sub("%([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)), name.split("=", 1)[1]): f"{parent}/{name}"
        for name in names
        if name.startswith("slice=")
    }


def slice_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Folder by name of every published slice of the table at ``path``; none before its first version."""
    names = _listed_versions(spark, path)[2]
    if not names:
        return {}
    jvm = spark.sparkContext._jvm
    listing = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{names[-1].split('.', 1)[1]}/{SLICES_FILE}")
    stream = listing.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(listing)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_slices(spark: SparkSession, path: str, version: str, values: Iterable[str | None] | None = None) -> None:
    """Make the slices in ``version`` the table's new ones, all at once.

    ``values`` are the slices to replace, those that the version has by default. Listed slices
    without rows in it end up empty. All other slices stay as they are.
    """
    written = _written_slices(spark, version)
    replaced = set(written) if values is None else {_slice_name(v) for v in values}
    if not set(written) <= replaced:
        raise ValueError(f"{version} has rows of other slices than {sorted(replaced)}")
    kept = {name: folder for name, folder in slice_folders(spark, path).items() if name not in replaced}
    listing = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version.rstrip('/')}/{SLICES_FILE}")
    stream = listing.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(listing, True)
    stream.write(bytearray(json.dumps(kept | written).encode()))
    stream.close()
    publish_version(spark, path, version)


def read_slices(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All published slices of the table at ``path``."""
    folders = [f"{path.rstrip('/')}/{folder}" for folder in slice_folders(spark, path).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def publish_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole new content of the table at ``path``."""
    publish_version(df.sparkSession, path, stage(df, path, "version"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest published version of a table that is replaced as a whole."""
    return spark.read.parquet(published_version(spark, path))


def stage(df: DataFrame, staging_root: str, name: str) -> str:
    """Write ``df`` to a fresh staging directory and return its path.

    Staging cuts the lineage of an expensive plan (the scan, match and rank
    run once) and gives validation and publishing the same immutable rows.
    """
    path = f"{staging_root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a delimited-text export with its declared schema, never inferred.

    The dialect: header line, comma separators, text fields in double quotes
    with inner quotes doubled, ``""`` an empty text, an unquoted ``\\N`` a
    missing value, timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` wall-clock
    time, and line breaks kept inside quoted fields. A row with the wrong
    number of fields fails the read instead of being padded or dropped.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\\N")
        .option("emptyValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` in the export dialect that :func:`read_export` reads."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("nullValue", "\\N")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel ranges of ``partition_column``.

    Spark turns the bounds into non-overlapping ``WHERE`` ranges whose first
    and last are open-ended, so every row is read exactly once.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create (or replace) a database table from ``df``, one connection per partition."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})
