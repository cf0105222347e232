"""Read tables as streams and apply each micro-batch to a store exactly once.

Spark's file source watches one directory and never splits a file across batches, but a store's files
span many directories, and an export may be a single file. Spark therefore watches a directory of
small batch manifests. Each lists the file splits for one micro-batch, which reads them in place.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartmill.errors import StreamResumeError
from cartmill.functions.literals import create_empty_df
from cartmill.operators.frames import temporary_tables, union_all
from cartmill.plans.loading.admission import register_new_entries
from cartmill.schema import Table
from cartmill.sources.shop import Source, open_shop
from cartmill.sources.store import Store, get_input_files

# The backlog is split into at least MIN_BATCHES batches of at most roughly BATCH_BYTES each.
MIN_BATCHES = 3
BATCH_BYTES = 256 << 30

# A file's rows are distributed over this many slices so that it can be split across batches.
# Consecutive rows are assigned _STRIDE slices apart, which keeps even small files balanced.
SLICES_PER_FILE = 60
_STRIDE = 23

POLL_SECONDS = 2

# Spark stops tracking files older than maxFileAge, and ignores new files with timestamps that old.
MAX_FILE_AGE = "36500d"

_SPLIT_SCHEMA = "table string, file string, first int, beyond int, size long"


class FileSplit(NamedTuple):
    """The slices of a table's file from ``first`` (inclusive) to ``beyond`` (exclusive)."""

    table: str
    file: str
    first: int
    beyond: int


def split_into_batches(file_sizes: Mapping[FileSplit, int]) -> list[list[FileSplit]]:
    """Divide splits into equally sized batches, given each split's file size in bytes."""
    total_weight = sum(
        size * (split.beyond - split.first) for split, size in file_sizes.items()
    )
    num_batches = max(
        MIN_BATCHES, math.ceil(total_weight / SLICES_PER_FILE / BATCH_BYTES)
    )
    batches, assigned_weight = defaultdict(list), 0
    for split, size in file_sizes.items():
        for slice_id in range(split.first, split.beyond):
            batch = batches[assigned_weight * num_batches // total_weight]
            first = batch.pop().first if batch and slice_id > split.first else slice_id
            batch.append(split._replace(first=first, beyond=slice_id + 1))
            assigned_weight += size
    return list(batches.values())


class StreamJob:
    """A named stream from the tables in ``source`` into the store ``out``.

    It stops once it has caught up, unless ``every`` sets a trigger interval such as
    ``"5 minutes"``. If the source is a store, it reads the initial snapshot and all later appends.
    Updates, deletes and compaction are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: Source,
        out: Store,
        every: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.shop = open_shop(spark, source)
        self.out = out
        self.every = every
        self._checkpoint = f"{out.root}/_checkpoints/{name}"
        self._notes = f"{self._checkpoint}/notes"

    def new_entries(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate feed entries within the batch and against this job's entire history."""
        return register_new_entries(self.out, f"{self.name}_seen_entries", batch_df)

    def run(
        self, tables: Sequence[Table], process_batch: Callable[..., object]
    ) -> None:
        """For each batch, call ``process_batch`` with one DataFrame per table, then commit.

        The batch id is part of that commit. After a restart, Spark replays the last batch if it is
        missing from the checkpoint, and the id shows whether the store has already committed it.
        """
        progress_key = f"{self.name}_batch"
        if progress_key in self.out.progress and not self.out.files.exists(
            self._checkpoint
        ):
            raise StreamResumeError(
                f"{self.name} has committed batches, but {self._checkpoint} is gone"
            )

        def on_batch(manifest_df: DataFrame, batch_id: int) -> None:
            if batch_id > self.out.progress.get(progress_key, -1):
                splits = [
                    FileSplit(*row)
                    for row in manifest_df.select(*FileSplit._fields).collect()
                ]
                # Refresh the snapshot, since rows may reference other rows from the same commit.
                self.shop = self.shop.reopened()
                with temporary_tables(self.spark):
                    process_batch(*(self._rows(table, splits) for table in tables))
                self.out.progress[progress_key] = batch_id
                self.out.commit()

        manifest_writer = self._announce(tables)
        next(manifest_writer)
        query = (
            self.spark.readStream.options(maxFilesPerTrigger=1, maxFileAge=MAX_FILE_AGE)
            .json(self._notes, _SPLIT_SCHEMA)
            .writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", self._checkpoint)
            .trigger(
                **(
                    {"processingTime": self.every}
                    if self.every
                    else {"availableNow": True}
                )
            )
            .start()
        )
        try:
            while not query.awaitTermination(POLL_SECONDS):
                if self.every:
                    next(manifest_writer)
        finally:
            query.stop()

    def _first_version(self, tables: Sequence[Table]) -> int:
        """Return the source version at which the stream started, or 0 for plain exports."""
        key = f"{self.name}_source"
        paths = [self.shop.export_path(table) for table in tables]
        if key not in self.out.progress:
            self.out.progress[key] = {
                "paths": paths,
                "version": self.shop.store.version,
            }
            self.out.commit()
        if (previous_paths := self.out.progress[key]["paths"]) != paths:
            raise StreamResumeError(
                f"{self.name} has read {previous_paths} and cannot go on with {paths}"
            )
        return self.out.progress[key]["version"]

    def _noted(self) -> dict[tuple[str, str], int]:
        """Return the number of slices per table and file that earlier runs wrote to manifests."""
        fs = self.out.files
        fs.make_folder(self._notes)
        splits_by_file = self.spark.read.json(self._notes, _SPLIT_SCHEMA).groupBy(
            "table", "file", "size"
        )
        slice_offsets = splits_by_file.max("beyond").collect()
        for _, file, size, _ in slice_offsets:
            if fs.exists(file) and fs.size(file) != size:
                raise StreamResumeError(
                    f"{file} has changed; a table that grows must gain new files"
                )
        return {(table, file): offset for table, file, _, offset in slice_offsets}

    def _announce(self, tables: Sequence[Table]) -> Iterator[None]:
        """On each iteration, write batch manifests for all available data not yet listed in one."""
        for table in tables:
            if self.shop.read(table).inputFiles():
                self.shop.check_columns(table)
        fs, shop = self.out.files, self.shop.reopened(self._first_version(tables))
        slice_offsets = self._noted()
        inputs = [
            (table, shop.read(table)) for table in tables if table.name in shop.store
        ]
        while True:
            version, shop = shop.store.version, shop.reopened()
            for table in tables:
                if table.name in shop.store:
                    inputs.append((table, shop.store.added_since(version, table.name)))
                else:
                    inputs.append((table, shop.read(table)))
            file_keys = {
                (table.name, file)
                for table, df in inputs
                for file in get_input_files(df)
            }
            file_keys = sorted(
                key for key in file_keys if slice_offsets.get(key) != SLICES_PER_FILE
            )
            splits = [
                FileSplit(*key, slice_offsets.get(key, 0), SLICES_PER_FILE)
                for key in file_keys
            ]
            file_sizes = {file: fs.size(file) for _, file in file_keys}
            for batch in split_into_batches(
                {split: file_sizes[split.file] + 1 for split in splits}
            ):
                lines = (
                    json.dumps(split._asdict() | {"size": file_sizes[split.file]})
                    for split in batch
                )
                fs.create_text(
                    f"{self._notes}/{uuid.uuid4().hex}.json", "\n".join(lines)
                )
            slice_offsets |= dict.fromkeys(file_keys, SLICES_PER_FILE)
            inputs = []
            yield

    def _rows(self, table: Table, splits: Sequence[FileSplit]) -> DataFrame:
        files_by_range = defaultdict(list)
        for split in splits:
            if split.table == table.name:
                files_by_range[split.first, split.beyond - 1].append(split.file)
        slice_id = F.col("_metadata.row_index") * _STRIDE % SLICES_PER_FILE
        reader = self.spark.read.schema(table.schema)
        dfs = (
            reader.parquet(*files_by_range[bounds]).filter(slice_id.between(*bounds))
            for bounds in files_by_range
        )
        return union_all([create_empty_df(self.spark, table.schema), *dfs])
