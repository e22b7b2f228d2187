"""A partitioned Parquet table that supports upserts and deletes by key."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from acoledger.functions.parsing import to_year
from acoledger.operators.frames import aggregate, derive_columns, union_by_name
from acoledger.operators.joins import join_null_safe
from acoledger.sources.folders import Folder, OwnFolder
from acoledger.sources.tables import create_local_relation, write_files

DEFAULT_BUCKETS = 64
_PARTITION_PREFIX = "part="
_EMPTY_PARTITION = "none"
_LAYOUT = "_LAYOUT"
_READY = "_READY"
_APPLIED = "_APPLIED"


@dataclass(frozen=True)
class MergedTable:
    """A plain Parquet table partitioned by ``year`` and a hash bucket of ``spread_by``.

    ``year`` is a SQL expression evaluated per row. A merge writes each affected partition once
    to a staging directory, then renames it into place. An interrupted run loses no data, as the
    next merge completes the pending renames. The partition layout is stored with the table, and
    writers with a different layout are rejected. Concurrent writers are not supported.

    A replaced partition is deleted if this instance wrote it, otherwise moved to ``_replaced``.
    """

    spark: SparkSession
    path: str
    spread_by: Sequence[str] = ("aco_id",)
    buckets: int = DEFAULT_BUCKETS
    year: str = "NULL"
    _written: dict[str, OwnFolder] = field(default_factory=dict, init=False, repr=False)

    def by_year(self, year_expr: str) -> "MergedTable":
        """Return a handle to the same table that derives the partition year from ``year_expr``."""
        return replace(self, year=year_expr)

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("part")

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` map to, at most ``buckets`` per year."""
        return [row.part for row in aggregate(self._placed(df), ["part"]).collect()]

    def read_parts(
        self, partitions: Sequence[str], template_df: DataFrame
    ) -> DataFrame:
        """Read ``partitions`` with the schema of ``template_df``, without listing other files."""
        paths = [
            self._part(partition).path
            for partition in set(partitions) & set(_list_partitions(self.folder))
        ]
        if not paths:
            return create_local_relation(
                self.spark, [], template_df.schema.toNullable().toDDL()
            )
        return self.spark.read.schema(template_df.schema).parquet(*paths)

    def open(self, template_df: DataFrame) -> None:
        """Validate the layout, recover interrupted merges and ensure an empty table is readable."""
        if not all(
            name.startswith((_PARTITION_PREFIX, "_", "."))
            for name in self.folder.names()
        ):
            raise FileExistsError(f"{self.path} holds more than a merged table")
        layout = f"{self.buckets} buckets of {', '.join(self.spread_by)} per year {self.year}"
        stored_layout = self.folder.read_mark(_LAYOUT)
        if not stored_layout:
            template_df.filter("false").write.mode("append").parquet(
                self._part(_EMPTY_PARTITION).path
            )
            self.folder.mark(_LAYOUT, layout)
        elif stored_layout != layout:
            raise ValueError(f"{self.path} has {stored_layout}, not {layout}")
        merges_dir = self.folder / "_merges"
        for staging_dir in (merges_dir / name for name in merges_dir.names()):
            if _READY in staging_dir.names() and _APPLIED not in staging_dir.names():
                for partition in _list_partitions(staging_dir / "rows"):
                    self._part(partition).retire()
                    (staging_dir / f"rows/{_PARTITION_PREFIX}{partition}").move_to(
                        self._part(partition)
                    )
                staging_dir.mark(_APPLIED)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.open(df)
        self._rewrite(
            self.gathered(df), _list_partitions(self.folder), may_add_parts=True
        )

    def merge(self, df: DataFrame, scope: DataFrame) -> None:
        """Delete the rows whose keys appear in ``scope`` and insert ``df`` in their place.

        The columns of ``scope`` form the merge key and must include those referenced by
        ``spread_by`` and ``year``. The operation is idempotent.
        """
        self.open(df)
        partitions = self.parts_of(scope)
        unchanged_df = join_null_safe(
            self.read_parts(partitions, df), scope, scope.columns, "left_anti"
        )
        self._rewrite(self.gathered(union_by_name([unchanged_df, df])), partitions)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by table partition. Large partitions are split across tasks."""
        return self._placed(df).hint("rebalance", "part").drop("part")

    def replace_parts(
        self, df: DataFrame, partitions: Sequence[str], are_gathered: bool = False
    ) -> None:
        """Overwrite ``partitions`` with ``df`` without reading their existing rows.

        Set ``are_gathered`` to skip the shuffle if ``df`` is already clustered by partition.
        """
        self.open(df)
        self._rewrite(df if are_gathered else self.gathered(df), partitions)

    def add_distinct(self, df: DataFrame) -> list[str]:
        """Insert ``df``, deduplicating against existing rows, and return the affected partitions."""
        self.open(df)
        partitions = self.parts_of(df)
        self._rewrite(
            self.gathered(
                union_by_name([self.read_parts(partitions, df), df]).distinct()
            ),
            partitions,
        )
        return partitions

    def _part(self, partition: str) -> Folder:
        return self.folder / f"{_PARTITION_PREFIX}{partition}"

    def _placed(self, df: DataFrame) -> DataFrame:
        year_expr = to_year(f"CAST({self.year} AS STRING)")
        bucket_expr = f"pmod(xxhash64({', '.join(self.spread_by)}), {self.buckets})"
        return derive_columns(
            df, part=f"concat('y', coalesce({year_expr}, 0), '_b', {bucket_expr})"
        )

    def _rewrite(
        self, df: DataFrame, partitions: Sequence[str], may_add_parts: bool = False
    ) -> None:
        if not (partitions or may_add_parts):
            return
        staging_dir = OwnFolder(self.spark, f"{self.path}/_merges/{uuid.uuid4().hex}")
        data_dir = staging_dir.own("rows")
        write_files(self._placed(df), data_dir.path, "part")
        if not (may_add_parts or set(_list_partitions(data_dir)) <= set(partitions)):
            staging_dir.remove()
            raise ValueError("some of the rows to merge lie outside the scope")
        for partition in partitions:
            (data_dir / f"{_PARTITION_PREFIX}{partition}").make()
        staging_dir.mark(_READY)
        for partition in _list_partitions(data_dir):
            self._switch(partition, data_dir.own(f"{_PARTITION_PREFIX}{partition}"))
        staging_dir.remove()

    def _switch(self, partition: str, staged_dir: OwnFolder) -> None:
        if previous_dir := self._written.pop(partition, None):
            previous_dir.remove()
        self._part(partition).retire()
        self._written[partition] = staged_dir.moved_to(self._part(partition))


def _list_partitions(folder: Folder) -> list[str]:
    partitions = (
        name.removeprefix(_PARTITION_PREFIX)
        for name in folder.names()
        if name.startswith(_PARTITION_PREFIX)
    )
    return [partition for partition in partitions if partition != _EMPTY_PARTITION]
