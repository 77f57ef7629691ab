"""Keyed replicas of base tables, for jobs that run point lookups while the source tables keep growing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from provendor.sources import files
from provendor.sources.json_files import load_document, write_document
from provendor.sources.schemas import TableSpec
from provendor.sources.tables import read_files, read_table, require_tables
from provendor.sources.upserts import UpsertTable
from provendor.sources.versions import find_current_version, new_version


class KeyedTableReplica(UpsertTable):
    """A replica of a base table's key and selected ``columns``, deduplicated by key. Rows with null keys are dropped.

    Set ``resent`` if the source may contain many redelivered rows; these are deduplicated in a separate shuffle.
    Otherwise, a full load deduplicates within the range partitioning that it already needs for the sorted write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: TableSpec,
        columns: Sequence[str],
        resent: bool = True,
    ):
        column_types = {
            column: source.columns[column] for column in (source.key, *columns)
        }
        super().__init__(spark, folder, TableSpec(source.name, column_types))
        self.source = source
        self.resent = resent
        self._listings = f"{self.folder}/listings"

    def catch_up(self, data_dir: str) -> None:
        """Load new source files incrementally, falling back to a full reload if any file was modified or removed.

        Files are recorded as processed only after their rows are written, so an interrupted call is safe to retry.
        """
        (path,) = require_tables(self.spark, data_dir, [self.source])
        current_files = files.list_data_files(self.spark, path)
        listing = find_current_version(self.spark, self._listings)
        processed_files = (
            load_document(self.spark, f"{listing}/files.json") if listing else None
        )
        if processed_files == current_files:
            return
        if processed_files and processed_files.items() <= current_files.items():
            new_files = sorted(current_files.keys() - processed_files.keys())
            self.upsert(
                self._one_per_key(read_files(self.spark, path, new_files, self.source))
            )
        elif self.resent:
            self.replace(
                self._one_per_key(read_table(self.spark, data_dir, self.source))
            )
        else:
            partitioned_df = read_table(
                self.spark, data_dir, self.source
            ).repartitionByRange(*self.keys)
            self._write(self._one_per_key(partitioned_df), on_top_of=[], is_dealt=True)
        with new_version(self.spark, self._listings) as listing:
            write_document(self.spark, f"{listing}/files.json", current_files)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        return (
            df.select(*self.spec.columns)
            .dropna(subset=self.keys)
            .dropDuplicates(self.keys)
        )
