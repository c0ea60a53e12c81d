"""Distributed file listing: list a folder on the executors and return a DataFrame."""

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.frames import create_local_df
from shelfline.storage import Location

LISTING_SCHEMA = "path string, size_bytes bigint, modified timestamp"

# Matches the files and folders that Spark's readers ignore.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|\z)"
_ENTRY_SCHEMA = f"{LISTING_SCHEMA}, is_folder boolean"


def list_files(
    spark: SparkSession, folder: Location, prefix_filter: Column | None = None
) -> DataFrame:
    """List every file visible to Spark's readers by relative ``path``, including zero-length files.

    One task lists the top level, then its subfolders are listed in parallel across the cluster.
    ``prefix_filter`` is an optional predicate on the start of ``path`` that restricts the listing.
    Return an empty DataFrame if the folder does not exist.
    """
    if not folder.exists():
        return create_local_df(spark, [], LISTING_SCHEMA)
    path_filter = ~F.col("path").rlike(_HIDDEN_PATH_PATTERN) & (
        F.lit(True) if prefix_filter is None else prefix_filter
    )
    if not (uri := folder.arrow_uri()):
        return _list_from_file_index(spark, folder).filter(path_filter)
    top_level_df = _expand_folders(
        create_local_df(spark, [{"path": "", "is_folder": True}], _ENTRY_SCHEMA),
        uri,
        False,
    )
    repartitioned_df = top_level_df.filter(path_filter).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return (
        _expand_folders(repartitioned_df, uri, True)
        .filter(path_filter & ~F.col("is_folder"))
        .drop("is_folder")
    )


def normalise_file_scan(scan: DataFrame, folder: Location) -> DataFrame:
    """Convert a ``binaryFile`` scan of ``folder`` to the listing schema plus ``content``."""
    return scan.select(
        _relative_path("path", folder),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
        "content",
    )


def _expand_folders(entries: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Replace each folder entry with the entries it contains."""

    # A closure is serialised with the job, so the executors need Arrow but not this package.
    def expand_batches(batches):
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_folder)
            for path in batch["path"].filter(is_folder).to_pylist():
                selector = fs.FileSelector(
                    f"{base_path}/{path}".rstrip("/"), recursive=recursive
                )
                file_infos = file_system.get_file_info(selector)
                columns = [
                    [entry.path[len(base_path) + 1 :] for entry in file_infos],
                    [entry.size for entry in file_infos],
                    [entry.mtime for entry in file_infos],
                    [entry.type == fs.FileType.Directory for entry in file_infos],
                ]
                yield from pa.table(columns, schema=batch.schema).to_batches(10_000)

    return entries.mapInArrow(expand_batches, _ENTRY_SCHEMA)


def _list_from_file_index(spark: SparkSession, folder: Location) -> DataFrame:
    """List files from Spark's file index, within the JVM. Empty files have a null ``modified``."""
    scan = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    uris = Column(spark._jvm.org.apache.spark.sql.functions.lit(scan._jdf.inputFiles()))
    normalised_uri = F.regexp_replace("uri", ":///", ":/")
    path = F.url_decode(F.replace(normalised_uri, F.lit("+"), F.lit("%2B")))
    return (
        spark.range(1)
        .select(F.explode(uris).alias("uri"))
        .select(_relative_path(path, folder))
        .join(normalise_file_scan(scan, folder).drop("content"), "path", "left")
        .fillna(0, "size_bytes")
    )


def _relative_path(path: Column | str, folder: Location) -> Column:
    return F.substr(path, F.lit(len(str(folder)) + 2)).alias("path")
