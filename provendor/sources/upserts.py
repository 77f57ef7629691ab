"""A merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from provendor.operators.joins import anti_join
from provendor.sources import files
from provendor.sources.json_files import load_document, write_document
from provendor.sources.keyed_files import build_key_pushdown_filter, write_sorted
from provendor.sources.schemas import TableSpec
from provendor.sources.versions import (
    find_current_version,
    new_version,
    parse_version_number,
    version_path,
)

# Compaction rewrites the snapshot once the deltas reach this fraction of its size.
_COMPACTION_RATIO = 0.25


class UpsertTable:
    """A base snapshot plus deltas of upserted rows, merged on read.

    Each write is atomic: it creates a version containing only its own rows and a manifest of the table's current
    ``parts``. At ``max_upserts`` deltas the table is compacted, which bounds read cost and the rows stored per key.
    Files are sorted by key, so point lookups skip most of each file. Set ``for_lookups=False`` to avoid the shuffle
    and storage overhead of that layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        keys: Sequence[str] = (),
        max_upserts: int = 32,
        for_lookups: bool = True,
    ):
        self.spark = spark
        self.folder = f"{folder}/{spec.name}"
        self.spec = spec
        self.keys = list(keys or [spec.key])
        self.max_upserts = max_upserts
        self.for_lookups = for_lookups
        self._rows_by_part: dict[int, int] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty snapshot."""
        return find_current_version(self.spark, self.folder) is not None

    def parts(self) -> list[int]:
        """Return the version numbers that make up the table: the snapshot, then the deltas in write order."""
        version = find_current_version(self.spark, self.folder)
        return load_document(self.spark, f"{version}/parts.json") if version else []

    def stored_rows(self) -> int:
        """Count the rows in all parts, including superseded rows. Parts are immutable, so their counts are cached."""
        parts = self.parts()
        for part in set(parts) - self._rows_by_part.keys():
            self._rows_by_part[part] = self._scan([part]).count()
        return sum(self._rows_by_part[part] for part in parts)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, on_top_of=[])

    def upsert(self, df: DataFrame) -> None:
        """Update or insert the rows of ``df``, whose keys must be unique. This operation is idempotent."""
        snapshot, *deltas = self._write(df, on_top_of=self.parts())
        if len(deltas) < self.max_upserts:
            return
        if sum(map(self._size, deltas)) >= _COMPACTION_RATIO * self._size(snapshot):
            self.replace(self.read())
        else:
            self._write(self._newest_per_key(self._scan(deltas)), on_top_of=[snapshot])

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching ``only`` on all or the leading key columns.

        Later writes do not affect the returned DataFrame.
        """
        parts = self.parts()
        if not parts:
            return self.spec.empty(self.spark)
        key_filter = (
            None
            if only is None
            else build_key_pushdown_filter(self.spark, only, self.keys[0])
        )
        df = self._scan(parts[:1], only, key_filter)
        if deltas := parts[1:]:
            updates_df = self._scan(deltas, only, key_filter)
            latest_df = (
                updates_df if len(deltas) == 1 else self._newest_per_key(updates_df)
            )
            df = anti_join(df, updates_df, self.keys).unionByName(latest_df)
        return df.select(*self.spec.columns)

    def _write(
        self, df: DataFrame, on_top_of: list[int], is_dealt: bool = False
    ) -> list[int]:
        with new_version(self.spark, self.folder) as version:
            part = parse_version_number(version)
            part_df = df.select(*self.spec.columns, lit(part).alias("_part"))
            if self.for_lookups:
                write_sorted(
                    part_df,
                    self._path(part),
                    self.keys,
                    in_ranges=not (on_top_of or is_dealt),
                )
            else:
                part_df.write.parquet(self._path(part), compression="zstd")
            write_document(self.spark, f"{version}/parts.json", [*on_top_of, part])
        return [*on_top_of, part]

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_part"))
        )
        return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    def _scan(
        self,
        parts: Sequence[int],
        only: DataFrame | None = None,
        key_filter: Column | None = None,
    ) -> DataFrame:
        df = self.spark.read.schema(f"{self.spec.ddl}, _part int").parquet(
            *map(self._path, parts)
        )
        if only is None:
            return df
        join_keys = [key for key in self.keys if key in only.columns]
        return df.filter(key_filter).join(
            only.select(*join_keys), join_keys, "left_semi"
        )

    def _size(self, part: int) -> int:
        return files.size_in_bytes(self.spark, self._path(part))

    def _path(self, part: int) -> str:
        return f"{version_path(self.folder, part)}/rows.parquet"
