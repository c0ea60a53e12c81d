"""Read a folder of raw files as an inbox table.

Files are identified by name only. If a name occurs in several subfolders, the latest file is kept,
as with any redelivery, and flagged with ``has_namesake`` so that the quality checks report it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.business_dates import Dates
from shelfline.operators.frames import broadcast_if_small, create_local_df
from shelfline.schemas import INBOX_FILE_SCHEMA
from shelfline.session import checkpoint_dataframe
from shelfline.sources.listing import list_files, normalise_file_scan
from shelfline.storage import Location

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(
    spark: SparkSession, folder: Location, dates: Dates = None
) -> DataFrame:
    """Read ``folder`` recursively, optionally filtering to file names containing one of ``dates``.

    Return an empty DataFrame if the folder does not exist.
    """
    if not folder.exists():
        return create_local_df(spark, [], INBOX_FILE_SCHEMA)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = list_files(spark, folder)
    if dates is not None:
        reader = reader.option(
            "pathGlobFilter", "*{" + ",".join(map(str, dates)) + "}*"
        )
        listing = listing.filter(_file_name().rlike("|".join(map(str, dates))))
    listing = checkpoint_dataframe(listing)
    # Spark's scan skips zero-length files, so take them from the listing.
    empty_files = as_empty_files(listing.filter("size_bytes = 0"))
    scanned_files = _to_inbox_schema(
        normalise_file_scan(reader.load(str(folder)), folder)
    )
    return deduplicate_by_file_name(scanned_files.unionByName(empty_files), listing)


def stream_folder(spark: SparkSession, folder: Location, options: dict) -> DataFrame:
    """Stream the files that arrive in ``folder``, excluding zero-length files."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    scan = reader.options(recursiveFileLookup=True, **options).load(str(folder))
    return _to_inbox_schema(normalise_file_scan(scan, folder))


def as_empty_files(listing: DataFrame) -> DataFrame:
    """Convert listing entries to inbox rows with empty content."""
    return _to_inbox_schema(listing.withColumn("content", F.lit("")))


def deduplicate_by_file_name(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Keep the latest file per name. Only ``listing`` is shuffled, not the file contents."""
    latest_path_agg = F.max_by("path", F.struct("modified", "path"))
    duplicates_df = (
        listing.groupBy(_file_name().alias("file_name"))
        .agg(latest_path_agg.alias("newest"), F.count("*").alias("files"))
        .filter("files > 1")
        .drop("files")
    )
    latest_path = F.col("newest")
    return (
        files.join(broadcast_if_small(duplicates_df), "file_name", "left")
        .filter(latest_path.isNull() | (latest_path == F.col("path")))
        .withColumn("has_namesake", latest_path.isNotNull())
        .drop("newest")
    )


def _file_name() -> Column:
    return F.substring_index("path", "/", -1)


def _to_inbox_schema(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {
            "file_name": _file_name(),
            "modified_at": F.col("modified").cast("timestamp_ntz"),
            "content": F.col("content").cast("string"),
        }
    )
