"""Partitioned tables with partition-level overwrites for safe reruns.

New partitions are written to a staging folder and renamed into place, so a failed job leaves no
partial writes. Unlike Spark's dynamic partition overwrite, this can replace a partition with an
empty one, and it never deletes an earlier run's output: the replaced version is kept under
``_superseded`` as an audit trail of what was planned or sent. If a job fails between the two
renames, readers fall back to the superseded version.
"""

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.operators.frames import broadcast_if_small, create_local_df, union_all
from shelfline.storage import Location

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Marks a superseded version as soft-deleted, meaning that no replacement is expected.
_WITHDRAWN_SUFFIX = "-withdrawn"

Partition = dt.date | int | None


@dataclass(frozen=True)
class Table:
    """A folder of ``key=value`` partitions, with a date or integer partition key.

    A ``rolling`` table is updated by successive micro-batches of a stream. It retains only the
    latest of the partition versions written by the current run.
    """

    spark: SparkSession
    location: Location
    schema: str
    key: str = "business_date"
    subfolders: tuple[str, ...] = ()
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)
    rolling: bool = False
    _own_versions: set[str] = field(default_factory=set, repr=False)

    def partitions(self) -> list[Partition]:
        """List the existing partitions, including empty ones."""
        return list(map(_parse_partition_value, self._present()))

    def folder_name(self, partition: Partition) -> str:
        return f"{self.key}={_NULL_PARTITION if partition is None else partition}"

    def folders(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[Partition, Location]:
        """Map the given partitions (all by default) to their locations, skipping missing ones."""
        paths = self._present(partitions)
        return {
            _parse_partition_value(name): self.location / path
            for name, path in paths.items()
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        root = str(self.location)
        paths = self._present(partitions)
        if not paths:
            return create_local_df(self.spark, [], self.schema)

        def scan(base_path: str, folders: list[str]) -> DataFrame:
            reader = self.spark.read.format(self.format).schema(self.schema)
            return reader.options(
                **self.options, **self.read_options, basePath=base_path
            ).load(folders)

        active_paths = [
            f"{root}/{name}" for name, path in paths.items() if name == path
        ]
        scans = [scan(root, active_paths)] if active_paths else []
        for name, path in paths.items():
            if name != path:
                fallback_df = scan(f"{root}/{path}", [f"{root}/{path}"])
                value = F.lit(_parse_partition_value(name)).cast(
                    fallback_df.schema[self.key].dataType
                )
                scans.append(fallback_df.withColumn(self.key, value))
        return union_all(scans).select(*self.columns())

    def latest(self) -> DataFrame:
        """Read the latest partition of a table that stores a full snapshot per partition."""
        if not (versions := self.partitions()):
            raise FileNotFoundError(f"Nothing has been written to {self.location}")
        return self.read([max(versions)]).drop(self.key)

    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def replace(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partitions``.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        with self.replacing(partitions) as staging:
            self.write(df.select(*self.columns()).hint("rebalance", self.key), staging)

    def log(self, df: DataFrame, partition: Partition = None) -> DataFrame:
        """Overwrite one partition (today's by default) with ``df`` and read it back."""
        partition = dt.date.today() if partition is None else partition
        partition_df = df.withColumn(self.key, F.lit(partition)).select(*self.columns())
        with self.replacing([partition]) as staging:
            self.write(partition_df.hint("rebalance"), staging)
        return self.read([partition]).drop(self.key)

    def update(
        self,
        partitions: Iterable[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows."""
        partitions = list(partitions)
        if partitions:
            self.restore()
            self.replace(transform(self.read(partitions)), partitions)

    def upsert(
        self, df: DataFrame, join_keys: list[str], partitions: Iterable[Partition]
    ) -> None:
        """Upsert ``df`` into ``partitions``, replacing existing rows that match on ``join_keys``.

        Only partitions with matching rows are rewritten; the others are appended to.
        """
        self.restore()
        source_df = df.select(*self.columns())
        matched_partitions = []
        if existing_partitions := self.folders(partitions):
            keys_df = broadcast_if_small(_select_aliased_keys(source_df, join_keys))
            matched_df = self.read(existing_partitions).join(
                keys_df, _null_safe_join_condition(join_keys), "left_semi"
            )
            matched_partitions = [
                row[0] for row in matched_df.select(self.key).distinct().collect()
            ]
        in_matched_partition = in_partitions(matched_partitions, self.key)
        if matched_partitions:
            unmatched_df = self.read(matched_partitions).join(
                keys_df, _null_safe_join_condition(join_keys), "left_anti"
            )
            self.replace(
                unmatched_df.unionByName(source_df.filter(in_matched_partition))
            )
        self.write(
            source_df.filter(~in_matched_partition).hint("rebalance", self.key),
            self.location,
        )

    @contextmanager
    def replacing(self, partitions: Iterable[Partition] = ()) -> Iterator[Location]:
        """Yield a staging folder and commit its partitions if the block succeeds."""
        with self.location.staging_folder() as staging:
            yield staging
            written_folders = set(staging.names(f"{self.key}=*"))
            for name in sorted(
                written_folders | set(map(self.folder_name, partitions))
            ):
                if name not in written_folders:
                    (staging / name).make_folder()
                previous_version = self.supersede(name)
                (staging / name).move_to(self.location / name)
                if previous_version and self.rolling and name in self._own_versions:
                    previous_version.remove()
                self._own_versions.add(name)

    def write(self, df: DataFrame, folder: Location, **options: object) -> None:
        """Append ``df`` to the partitions in ``folder``, keeping its distribution and order."""
        writer = df.write.format(self.format).options(**self.options, **options)
        writer.partitionBy(self.key, *self.subfolders).mode("append").save(str(folder))

    def withdraw(self, partitions: Iterable[Partition]) -> None:
        """Soft-delete partitions, so that they are treated as missing rather than empty."""
        for name, path in self._present(partitions).items():
            (self.location / path).move_to(
                self.location / f"{_version_path(name)}{_WITHDRAWN_SUFFIX}"
            )

    def supersede(self, name: str) -> Location | None:
        """Move the partition or file ``name`` to ``_superseded``, if it exists."""
        if not (self.location / name).exists():
            return None
        version = self.location / _version_path(name)
        (self.location / name).move_to(version)
        return version

    def restore(self) -> None:
        """Restore partitions left in ``_superseded`` by a job that failed between renames."""
        for name, path in self._present().items():
            if name != path:
                (self.location / path).move_to(self.location / name)

    def _present(self, partitions: Iterable[Partition] | None = None) -> dict[str, str]:
        """Map each partition's folder name to the path of its latest complete version."""
        requested_names = (
            None if partitions is None else set(map(self.folder_name, partitions))
        )
        if requested_names == set():
            return {}

        def list_partition_names(folder: Location) -> set[str]:
            names = set(folder.names(f"{self.key}=*"))
            return names if requested_names is None else names & requested_names

        paths = {name: name for name in list_partition_names(self.location)}
        for name in list_partition_names(self.location / "_superseded") - set(paths):
            versions = (self.location / f"_superseded/{name}").names("[0-9]*")
            if versions and not versions[-1].endswith(_WITHDRAWN_SUFFIX):
                paths[name] = f"_superseded/{name}/{versions[-1]}"
        return dict(sorted(paths.items()))


def in_partitions(
    partitions: Sequence[Partition] | None, key: str = "business_date"
) -> Column:
    """Build a null-safe filter for rows in ``partitions``. Passing None matches every row."""
    if partitions is None:
        return F.lit(True)
    matches_non_null = F.col(key).isin(
        [value for value in partitions if value is not None]
    )
    return F.when(F.col(key).isNull(), None in partitions).otherwise(matches_non_null)


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no null-safe match in ``right_df`` on ``join_keys``."""
    if left_df.isLocal() and left_df.isEmpty():
        return left_df
    return left_df.join(
        broadcast_if_small(_select_aliased_keys(right_df, join_keys)),
        _null_safe_join_condition(join_keys),
        "left_anti",
    )


def _select_aliased_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    return df.select(*(F.col(name).alias(f"other_{name}") for name in join_keys))


def _null_safe_join_condition(join_keys: list[str]) -> list[Column]:
    return [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in join_keys]


def _version_path(name: str) -> str:
    return f"_superseded/{name}/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"


def _parse_partition_value(folder_name: str) -> Partition:
    raw_value = folder_name.partition("=")[2]
    if raw_value == _NULL_PARTITION:
        return None
    return int(raw_value) if raw_value.isdigit() else dt.date.fromisoformat(raw_value)
