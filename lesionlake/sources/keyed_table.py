"""A merge-on-read Parquet table that supports upserts and deletes without rewriting or removing files.

Each change is written to its own folder and then published by a small commit file, so an interrupted
write leaves either the old or the new table version. Only one writer is supported at a time.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from lesionlake.functions.expressions import column_list, named_columns, quoted
from lesionlake.plans.joins import (
    broadcast_within_limit,
    lookup_join,
    broadcast_size_expr,
)
from lesionlake.sources.filesystem import (
    list_child_names,
    qualify,
    read_file,
    resolve,
    write_file,
)
from lesionlake.sources.stored_rows import ROW_LOCATION_COLUMN, with_row_location
from lesionlake.sources.tables import empty_dataframe

CHANGES_BEFORE_COMPACTION = 16

_METADATA_COLUMNS = {
    "_version": "integer",
    "_supersedes": "boolean",
    "_deleted": "boolean",
}


class Change(NamedTuple):
    """Metadata for one data folder. ``key_bytes`` is the size of its keys that may also occur in earlier folders."""

    folder: str
    n_rows: int
    key_bytes: int


class Commit(NamedTuple):
    version: int = 0
    batch_id: int = -1
    changes: Sequence[Change] = ()


def _with_metadata_columns(
    df: DataFrame, version: int, delete_where: str, new_where: str
) -> DataFrame:
    metadata_columns = named_columns(
        _version=str(version),
        _supersedes=f"({new_where}) IS NOT TRUE",
        _deleted=f"({delete_where}) IS TRUE",
    )
    return df.select("*", *metadata_columns)


class KeyedTable:
    """A table at ``location`` with ``keys`` as its primary key."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.location = qualify(spark, location)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self._key = f"struct({column_list(keys)})"

    def last_commit(self) -> Commit:
        commit_files = [
            name
            for name in list_child_names(f"{self.location}/commits")
            if name.endswith(".json")
        ]
        if not commit_files:
            return Commit()
        commit = Commit(
            **json.loads(
                read_file(*resolve(f"{self.location}/commits/{commit_files[-1]}"))
            )
        )
        return commit._replace(changes=[Change(*change) for change in commit.changes])

    def read(self, with_places: bool = False) -> DataFrame:
        """Return a snapshot of the current table. Later commits do not affect the returned DataFrame."""
        changes = self.last_commit().changes
        if not changes:
            return empty_dataframe(self.spark, self.schema)
        snapshot_df = (
            self._newest(changes).filter("NOT _deleted").drop(*_METADATA_COLUMNS)
        )
        return snapshot_df if with_places else snapshot_df.drop(ROW_LOCATION_COLUMN)

    def _newest(self, changes: Sequence[Change]) -> DataFrame:
        """Return the latest row per key in ``changes``, including tombstones and metadata columns."""
        df = self._scan(changes)
        if superseding_changes := [
            change for change in changes[1:] if change.key_bytes
        ]:
            updates_df = self._scan(superseding_changes).filter("_supersedes")
            latest_versions_df = updates_df.groupBy(*named_columns(_key=self._key)).agg(
                *named_columns(_newest="max(_version)")
            )
            latest_versions_df = broadcast_within_limit(
                latest_versions_df,
                sum(change.key_bytes for change in superseding_changes),
            )
            df = lookup_join(
                df.selectExpr("*", f"{self._key} AS _key"), latest_versions_df, "_key"
            )
            df = df.filter("_version >= coalesce(_newest, 0)")
        return df.drop("_key", "_newest")

    def upsert(
        self,
        df: DataFrame,
        delete_where: str = "false",
        new_where: str = "false",
        batch_id: int | None = None,
    ) -> DataFrame:
        """Upsert rows, deleting those that match ``delete_where``. Keys must be unique within ``df``.

        ``new_where`` selects rows whose keys are known to be new, which lets readers skip the join for them.
        ``batch_id`` is stored in the same commit, so a stream can track which batches it has applied.
        Returns the written rows. Empty input leaves the table version unchanged.
        """
        last_commit = self.last_commit()
        version = last_commit.version + 1
        new_change = self._write(
            _with_metadata_columns(
                df, version, delete_where, new_where if last_commit.changes else "true"
            ),
            version,
        )
        if new_change.n_rows:
            changes = [*last_commit.changes, new_change]
            self._commit(
                Commit(
                    version,
                    last_commit.batch_id if batch_id is None else batch_id,
                    changes,
                )
            )
            # Limit write amplification: compact a folder only once later folders total at least as many rows.
            row_counts = [change.n_rows for change in changes]
            compaction_starts = [
                start
                for start, n_rows in enumerate(row_counts)
                if n_rows <= sum(row_counts[start + 1 :])
            ]
            if len(changes) > CHANGES_BEFORE_COMPACTION and compaction_starts:
                self.compact(compaction_starts[0])
        return self._scan([new_change]).drop(ROW_LOCATION_COLUMN, *_METADATA_COLUMNS)

    def compact(self, start: int = 0) -> None:
        """Merge changes from index ``start`` onward into one folder. Folders not in the last commit may be expired."""
        last_commit = self.last_commit()
        if last_commit.changes:
            latest_df = self._newest(last_commit.changes[start:])
            merged_change = self._write(
                latest_df if start else latest_df.filter("NOT _deleted"),
                last_commit.version + 1,
            )
            self._commit(
                Commit(
                    last_commit.version + 1,
                    last_commit.batch_id,
                    [*last_commit.changes[:start], merged_change],
                )
            )

    def _scan(self, changes: Sequence[Change]) -> DataFrame:
        storage_schema = StructType(list(self.schema.fields))
        for name, data_type in _METADATA_COLUMNS.items():
            storage_schema.add(name, data_type)
        folders = (f"{self.location}/{change.folder}" for change in changes)
        return with_row_location(
            self.spark.read.schema(storage_schema).parquet(*folders)
        )

    def _write(self, df: DataFrame, version: int) -> Change:
        folder = f"changes/{version:010d}-{uuid.uuid4().hex}"
        output_df = df.selectExpr(*map(quoted, self.schema.names), *_METADATA_COLUMNS)
        metric_columns = named_columns(
            n_rows="count(*)",
            key_bytes=broadcast_size_expr(self._key, where="_supersedes"),
        )
        observation = Observation()
        output_df.observe(observation, *metric_columns).write.parquet(
            f"{self.location}/{folder}"
        )
        return Change(folder, **observation.get)

    def _commit(self, commit: Commit) -> None:
        commit_path = f"{self.location}/commits/{commit.version:010d}.json"
        if self.last_commit().version >= commit.version:
            raise FileExistsError(
                f"Another writer has changed {self.location} in the meantime"
            )
        write_file(*resolve(commit_path), json.dumps(commit._asdict()).encode())
