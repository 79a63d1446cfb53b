"""Parquet tables with atomic writes, for clusters without Delta Lake.

Spark's built-in save modes delete before writing, and its file sink hides rows added by batch jobs.
Here Spark writes to a staging directory, which is committed with a single rename:

    <table>/added/<writer>/<batch id>/day=<date>/
    <table>/rewritten/<version>/day=<date>/

Batch retries are idempotent because the target path already exists. Each rewrite includes a listing
of the active partition directories, so the table is the latest listing plus any later appends.
Like a streaming checkpoint, this requires atomic renames. For history or concurrent rewrites, use
Delta Lake.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import cached_property, reduce
from itertools import pairwise

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.sources.files import HadoopFileSystem, escape_glob
from gaugelake.sources.tables import (
    MicroBatch,
    DatePartitionedTable,
    Snapshot,
    create_empty_df,
)
from gaugelake.sources.workspace import cached

DATA_SUBDIRS = ("added", "rewritten")

_DAY_PARTITION_GLOB = "{added/*,rewritten}/*/day=*"
# A reader can lag by this many rewrites before `remove_own_outdated` deletes its files.
_GRACE_REWRITES = 20


def extract_path_segments(from_end: int, count: int = 1) -> Column:
    """Extract `count` segments of a row's file path, starting `from_end` segments from the end.

    Spark evaluates path filters per row, so a regular expression would cost more than the scan.
    """
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", -from_end), "/", count
    )


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits a rewrite first. Retry the failed job."""


@dataclass
class _PartitionListing:
    """A table's partition directories, each writer's last included batch, and the rewrite version."""

    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    number: int = 0

    def by_day(self) -> dict[str, list[str]]:
        dirs_by_day: dict[str, list[str]] = {}
        for folder in self.folders:
            dirs_by_day.setdefault(folder.rpartition("=")[2], []).append(folder)
        return dirs_by_day


class StagedTable(DatePartitionedTable):
    """A Parquet table that commits writes through a staging directory."""

    def exists(self) -> bool:
        return any(
            self.files.exists(f"{self.path}/{subdir}") for subdir in DATA_SUBDIRS
        )

    def rewrites(self) -> int:
        """Return the number of committed rewrites."""
        return max(map(int, self.files.names(f"{self.path}/rewritten")), default=0)

    def folders(self) -> dict[str, list[str]]:
        """Return the active partition directories for each day."""
        return {
            day: [f"{self.path}/{name}" for name in dirs]
            for day, dirs in self._now().by_day().items()
        }

    def superseded(self) -> list[str]:
        """List superseded directories, which can be archived once all running streams are past them."""
        all_dirs = set(self._matching(_DAY_PARTITION_GLOB))
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_dirs - set(self._now().folders))
        ]

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `days`. Later writes do not affect the result."""
        return self._read(self._now(), days)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the table, with the latest day partition as its recent rows."""
        listing = self._now()
        return Snapshot(
            self._read(listing), self._read(listing, sorted(listing.by_day())[-1:])
        )

    def read_stream(self, checkpoint: str | None = None) -> DataFrame:
        """Stream the current rows as one backlog, then later appends. Rewrites do not re-emit rows.

        A restartable stream must pass its `checkpoint`, where the starting version is recorded.
        """
        start_listing = self._listing(
            self._origin_of(checkpoint) if checkpoint else self.rewrites()
        )
        writer = extract_path_segments(4)
        batch_id = extract_path_segments(3).cast("long")
        is_new_append = writer != "rewritten"
        if start_listing.batches:
            last_batch_ids = F.from_json(
                F.lit(json.dumps(start_listing.batches)), "map<string, long>"
            )
            is_new_append &= batch_id > F.coalesce(last_batch_ids[writer], F.lit(-1))
        is_listed = extract_path_segments(4, 3).isin(
            [folder.removeprefix("added/") for folder in start_listing.folders]
        )
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        stream_df = reader.parquet(f"{escape_glob(self.path)}/{_DAY_PARTITION_GLOB}")
        return stream_df.filter(is_listed | is_new_append)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append `df`, skipping the write if `batch` is already committed."""
        batch = batch or MicroBatch(f"job-{uuid.uuid4().hex}", 0)
        if not self._has(batch):
            self.files.claim(
                self._stage(df), f"{self.path}/added/{batch.stream_id}/{batch.number}"
            )

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        listing = self._now()
        self._switch(self._stage(df, in_time_order=True), listing, listing.by_day())

    def rewrite(
        self,
        days: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
        batch: MicroBatch | None = None,
        most_files: Mapping[str, int] | None = None,
    ) -> None:
        """Rewrite the partitions for `days` using `transform`, sorting each file by time.

        Concurrent appends are preserved. `verify` receives the existing and staged rows before the
        commit and can raise to abort it. If `transform` produces more files for a day than
        `most_files` allows, consecutive files are merged.
        """
        listing = self._now()
        existing_df = self._read(listing, days)
        staging_dir = self._stage(transform(existing_df), in_time_order=True)
        staged_partitions = self.files.names(staging_dir)
        if unexpected_days := {
            name.removeprefix("day=") for name in staged_partitions
        } - set(days):
            raise ValueError(
                f"rows of {sorted(unexpected_days)} are outside the rewrite"
            )
        if most_files:
            self._join_files(staging_dir, most_files)
        if verify:
            verify(
                existing_df,
                self._read_folders(
                    [f"{staging_dir}/{name}" for name in staged_partitions]
                ),
            )
        if batch:
            listing.batches[batch.stream_id] = batch.number
        self._switch(staging_dir, listing, days)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch: MicroBatch | None = None
    ) -> None:
        """Upsert `df` on `keys` by rewriting the affected day partitions."""

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(df, list(keys), "anti").unionByName(
                df.select(*existing_df.columns)
            )

        if not (batch and self._has(batch)):
            with cached(df):
                if days := self.days_of(df):
                    self.rewrite(days, merge_updates, batch=batch)

    def remove_own_outdated(self) -> None:
        """Vacuum this instance's superseded writes after the grace period, for jobs that rewrite often."""
        while len(self._outdated) > _GRACE_REWRITES:
            for folder in self._outdated.pop(0):
                self.files.remove(f"{self.path}/{folder}")

    @cached_property
    def _written(self) -> set[str]:
        return set()

    @cached_property
    def _outdated(self) -> list[set[str]]:
        return []

    def _listing(self, version: int) -> _PartitionListing:
        if not version:
            return _PartitionListing()
        return _PartitionListing(
            **json.loads(
                self.files.read_text(f"{self.path}/rewritten/{version}/_listing.json")
            )
        )

    def _now(self) -> _PartitionListing:
        """Return the latest rewrite's listing plus later appends, without scanning earlier batches."""
        listing = self._listing(self.rewrites())
        for writer in self.files.names(f"{self.path}/added"):
            batch_ids = map(int, self.files.names(f"{self.path}/added/{writer}"))
            if new_ids := [
                batch_id
                for batch_id in batch_ids
                if batch_id > listing.batches.get(writer, -1)
            ]:
                listing.folders += self._matching(
                    f"added/{writer}/{{{','.join(map(str, new_ids))}}}/day=*"
                )
                listing.batches[writer] = max(new_ids)
        return listing

    def _origin_of(self, checkpoint: str) -> int:
        fs = HadoopFileSystem(self.spark, checkpoint)
        origin_dir = f"{checkpoint}/origin"
        if not fs.names(origin_dir):
            fs.make_folder(f"{origin_dir}/{self.rewrites()}")
        return int(fs.names(origin_dir)[0])

    def _has(self, batch: MicroBatch) -> bool:
        is_listed = batch.number <= self._listing(self.rewrites()).batches.get(
            batch.stream_id, -1
        )
        return is_listed or self.files.exists(
            f"{self.path}/added/{batch.stream_id}/{batch.number}"
        )

    def _matching(self, pattern: str) -> list[str]:
        root = f"{self.files.qualified(self.path)}/"
        return [
            path.removeprefix(root)
            for path in self.files.matching(f"{escape_glob(self.path)}/{pattern}")
        ]

    def _read(
        self, listing: _PartitionListing, days: Collection[str] | None = None
    ) -> DataFrame:
        selected_dirs = (
            dirs
            for day, dirs in listing.by_day().items()
            if days is None or day in days
        )
        return self._read_folders(
            [f"{self.path}/{folder}" for dirs in selected_dirs for folder in dirs]
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(escape_glob, paths))

    def _stage(self, df: DataFrame, in_time_order: bool = False) -> str:
        if set(self.files.names(self.path)) - set(DATA_SUBDIRS):
            raise ValueError(
                f"{self.path} holds files that were not written through staging"
            )
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        self._writer(df, in_time_order).save(staging_dir)
        return staging_dir

    def _join_files(self, staging_dir: str, most_files: Mapping[str, int]) -> None:
        """Compact staged files by concatenating them, which preserves row order without a sort."""

        def merge_files(partition_dir: str, file_names: list[str]) -> None:
            input_paths = [f"{partition_dir}/{name}" for name in file_names]
            temp_dir = f"{staging_dir}/_{uuid.uuid4().hex}"
            merged_df = reduce(
                DataFrame.union,
                (self._read_folders([input_path]) for input_path in input_paths),
            )
            merged_df.coalesce(1).write.parquet(temp_dir)
            for name in self.files.names(temp_dir):
                self.files.claim(f"{temp_dir}/{name}", f"{partition_dir}/{name}")
            for path in (*input_paths, temp_dir):
                self.files.remove(path)

        with ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism) as pool:
            futures = []
            for day, max_files in most_files.items():
                partition_dir = f"{staging_dir}/day={day}"
                file_names = sorted(self.files.names(partition_dir), key=len)
                bounds = pairwise(
                    len(file_names) * i // max_files for i in range(max_files + 1)
                )
                for file_group in (
                    file_names[start:end] for start, end in bounds if end > start + 1
                ):
                    futures.append(
                        pool.submit(
                            inheritable_thread_target(self.spark)(merge_files),
                            partition_dir,
                            file_group,
                        )
                    )
            for future in futures:
                future.result()

    def _switch(
        self, staging_dir: str, base_listing: _PartitionListing, days: Collection[str]
    ) -> None:
        """Commit the staged data as the next version, replacing the `days` partitions in `base_listing`."""
        version_dir = f"rewritten/{base_listing.number + 1}"
        retained_dirs = [
            folder
            for day, dirs in base_listing.by_day().items()
            if day not in days
            for folder in dirs
        ]
        new_dirs = [f"{version_dir}/{name}" for name in self.files.names(staging_dir)]
        listing = _PartitionListing(
            retained_dirs + new_dirs, base_listing.batches, base_listing.number + 1
        )
        self.files.write_text(
            f"{staging_dir}/_listing.json", json.dumps(asdict(listing))
        )
        if not self.files.claim(staging_dir, f"{self.path}/{version_dir}"):
            raise ConcurrentWriteError(f"{self.path} was rewritten meanwhile")
        self._outdated.append(self._written - set(retained_dirs))
        self._written = self._written & set(retained_dirs) | set(new_dirs)
