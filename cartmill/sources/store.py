"""A directory of Parquet tables with atomic multi-table commits.

Spark writes every change to a new subdirectory. A commit is one small JSON file that lists the
subdirectories, or individual files, of each table::

    <root>/_commits/00000002.json
    <root>/shop_orders/<write id>/part-*.parquet

Readers see only what the latest commit lists, so a failed job leaves no partial writes in any
table, and a long-running report keeps reading the snapshot it started with. Files are never
overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartmill.errors import CommitConflictError
from cartmill.functions.literals import create_empty_df
from cartmill.operators.frames import materialize
from cartmill.operators.joins import join_parent
from cartmill.session import new_scratch_path
from cartmill.sources.files import HadoopFileSystem, path_of

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableManifest:
    """A table's schema and the immutable files or directories that hold its data."""

    schema: str
    paths: list[str] = field(default_factory=list)


def get_input_files(df: DataFrame) -> list[str]:
    return sorted(map(path_of, df.inputFiles()))


class Store:
    """The latest snapshot of a store, plus pending changes that only :meth:`commit` publishes.

    ``progress`` holds small JSON values, such as the last completed batch. It is committed
    atomically with the tables, which makes reruns idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        """Open the store in ``root``, by default at its latest version, or create a scratch one."""
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.root = self.files.absolute(str(root or new_scratch_path(spark, "store")))
        self.version = self._newest_version() if version is None else version
        self.progress: dict = {}
        self._listings: dict[str, TableManifest] = {}
        self._added: defaultdict[str, list[str]] = defaultdict(list)
        if self.version:
            state = self._state(self.version)
            self.progress = state["progress"]
            self._listings = {
                name: TableManifest(**entry) for name, entry in state["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._listings

    @property
    def table_names(self) -> list[str]:
        return sorted(self._listings)

    def listing(self, name: str) -> TableManifest:
        """Return the table's manifest with absolute paths."""
        if name not in self:
            raise KeyError(f"the store in {self.root} has no table {name}")
        manifest = self._listings[name]
        return replace(manifest, paths=[self._resolve(path) for path in manifest.paths])

    def state_of(self, names: Sequence[str]) -> str:
        """Return a fingerprint that is stable as long as these tables consist of the same files."""
        manifests_json = json.dumps([asdict(self.listing(name)) for name in names])
        return hashlib.sha256(manifests_json.encode()).hexdigest()

    def read(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or a subset of its files, including uncommitted changes."""
        manifest = self.listing(name)
        schema = StructType.fromDDL(manifest.schema)
        paths = manifest.paths if paths is None else paths
        if not paths:
            return create_empty_df(self.spark, schema)
        # Spark puts partition columns last, regardless of the declared schema.
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def added_since(self, version: int, name: str) -> DataFrame:
        """Return the rows appended by commits after ``version``, as originally written."""
        states = map(self._state, range(version + 1, self.version + 1))
        added_paths = (
            path for state in states for path in state["added"].get(name, [])
        )
        return self.read(name, [self._resolve(path) for path in added_paths])

    def stage(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write rows to a new directory that is not yet part of any table, and return its path."""
        staged_dir = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(staged_dir)
        return staged_dir

    def stage_parts(
        self,
        name: str,
        df: DataFrame,
        partition_key: Column,
        partition_by: Sequence[str] = (),
    ) -> defaultdict[str, list[str]]:
        """Stage rows for several tables or commits in one pass.

        Returns the directories per ``partition_key`` value, which must be a plain word or a date.
        """
        staged_dir = self.stage(
            name, df.withColumn("part", partition_key), ["part", *partition_by]
        )
        partition_dirs = defaultdict(list)
        for entry in self.files.names_in(staged_dir):
            if entry.startswith("part="):
                partition_dirs[entry.removeprefix("part=")].append(
                    f"{staged_dir}/{entry}"
                )
        return partition_dirs

    def declare(self, name: str, ddl: str) -> None:
        """Create an empty table from a DDL schema string if it does not exist."""
        self.attach(name, StructType.fromDDL(ddl))

    def drop(self, name: str) -> None:
        """Drop a table from the store. Its files are retained for active readers."""
        self._listings.pop(name, None)

    def attach(self, name: str, schema: StructType, *paths: str) -> None:
        """Add existing Parquet files to a table without copying, creating the table if needed."""
        ddl = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in schema)
        manifest = self._listings.get(name, TableManifest(ddl))
        if manifest.schema != ddl:
            raise ValueError(f"{name} has the columns ({manifest.schema}), not ({ddl})")
        self._list(name, replace(manifest, paths=[*manifest.paths, *paths]))
        self._added[name] += map(self._relative, paths)

    def adopt(self, name: str, manifest: TableManifest) -> None:
        """Attach the files of another store's table without copying them."""
        self.attach(name, StructType.fromDDL(manifest.schema), *manifest.paths)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as written."""
        staged_dir = self.stage(name, df)
        self.attach(name, df.schema, staged_dir)
        return self.spark.read.schema(df.schema).parquet(staged_dir)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with the given rows and return them as written."""
        staged_dir = self.stage(name, df, partition_by)
        self.drop(name)
        self.attach(name, df.schema, staged_dir)
        return self.read(name)

    def append_any(self, name: str, df: DataFrame) -> None:
        """Like :meth:`append`, but skip the write if ``df`` is empty."""
        df = materialize(df, "rows")
        self.attach(name, df.schema, *([] if df.isEmpty() else [self.stage(name, df)]))

    def rewrite(self, name: str, files: Collection[str], df: DataFrame) -> DataFrame:
        """Replace ``files`` of an unpartitioned table with ``df`` and return the written rows."""
        staged_dir = self.stage(name, df)
        removed_files = set(files)
        affected_dirs = {file.rpartition("/")[0] for file in removed_files}
        manifest, paths = self.listing(name), []
        for path in manifest.paths:
            paths += (
                get_input_files(self.read(name, [path]))
                if path in affected_dirs
                else [path]
            )
        if unknown_files := removed_files.difference(paths):
            raise ValueError(f"{name} does not list the files {sorted(unknown_files)}")
        self._list(
            name,
            replace(
                manifest,
                paths=[*(p for p in paths if p not in removed_files), staged_dir],
            ),
        )
        return self.read(name, [staged_dir])

    def delete(self, name: str, *key_dfs: DataFrame) -> dict[str, int]:
        """Delete rows that match a row of any of the materialized ``key_dfs`` on all its columns.

        Only files with matching rows are rewritten. Returns the deleted row count per such file.
        """

        def flag_deletes(df: DataFrame) -> DataFrame:
            joined = df.select("*", "_metadata.file_path", "_metadata.row_index")
            joined = joined.withColumn("_doomed", F.lit(False))
            for key_df in key_dfs:
                join_key = F.struct(*key_df.columns).alias("_key")
                delete_keys = key_df.select(
                    join_key, F.lit(True).alias("_hit")
                ).distinct()
                options = {"spread_by": "row_index", "keys_like": df.select(join_key)}
                joined = (
                    join_parent(
                        joined.select("*", join_key),
                        delete_keys,
                        "_key",
                        "left",
                        **options,
                    )
                    .withColumn("_doomed", F.col("_doomed") | F.isnotnull("_hit"))
                    .drop("_key", "_hit")
                )
            return joined

        if not key_dfs or not self.listing(name).paths:
            return {}
        match_counts = (
            flag_deletes(self.read(name)).filter("_doomed").groupBy("file_path").count()
        )
        deletes_by_file = {
            path_of(file): count for file, count in match_counts.collect()
        }
        if deletes_by_file:
            df = self.read(name, list(deletes_by_file))
            self.rewrite(
                name,
                deletes_by_file,
                flag_deletes(df).filter("NOT _doomed").select(*df.columns),
            )
        return deletes_by_file

    def upsert(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Insert rows, replacing existing rows with the same key. Key matching is null-safe.

        Returns the rows as written, including any columns that are not in the table's schema.
        """
        df = materialize(df, "changes")
        if df.isEmpty():
            return create_empty_df(self.spark, df.schema)
        self.delete(name, df.select(*key_columns))
        manifest = self.listing(name)
        staged_dir = self.stage(name, df)
        self._list(name, replace(manifest, paths=[*manifest.paths, staged_dir]))
        return self.spark.read.schema(df.schema).parquet(staged_dir)

    def commit(self) -> None:
        """Publish all changes atomically. Fail if another writer has committed in the meantime."""
        tables = {name: asdict(self._listings[name]) for name in self.table_names}
        state = {"tables": tables, "added": self._added, "progress": self.progress}
        if not self.files.create_text(
            self._commit_file(self.version + 1), json.dumps(state)
        ):
            raise CommitConflictError(
                f"{self.root} has changed since version {self.version}"
            )
        self.version += 1
        self._added.clear()
        log.info("committed version %d of %s", self.version, self.root)

    def _list(self, name: str, manifest: TableManifest) -> None:
        self._listings[name] = replace(
            manifest, paths=[*map(self._relative, manifest.paths)]
        )

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.root}/")

    def _resolve(self, path: str) -> str:
        return path if ":/" in path else f"{self.root}/{path}"

    def _state(self, version: int) -> dict:
        return json.loads(self.files.read_text(self._commit_file(version)))

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _newest_version(self) -> int:
        """Binary search for the latest version. Versions have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
