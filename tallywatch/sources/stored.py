"""Versioned outputs with atomic commits, safe against interrupted runs.

Nothing is overwritten in place. Each write goes to a new folder, which readers ignore until a
commit marker is added as the last step. An output supports concurrent readers but a single writer.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywatch.sources.files import FileSystem

_COMMIT_MARKER = "_COMMITTED"
_PART = "part"
_UNPARTITIONED = ""


@dataclass(frozen=True)
class Version:
    """A single write, stored in a folder named ``<number>_<label>_<attempt>``."""

    root: str
    name: str
    notes: dict = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def number(self) -> int:
        return int(self.name.partition("_")[0])

    @property
    def label(self) -> str:
        return self.name.partition("_")[2].rpartition("_")[0]


class VersionedFolder:
    """A folder of numbered versions, where the latest committed version is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._files.names_in(self.root)):
            marker = f"{self.root}/{name}/{_COMMIT_MARKER}"
            if name[:1].isdigit() and self._files.exists(marker):
                yield Version(
                    self.root, name, json.loads(self._files.read_text(marker))
                )

    def latest(self) -> Version | None:
        return next(self.history(), None)

    @contextmanager
    def new_version(self, label: str) -> Iterator[Version]:
        """Yield a new version for data and metadata, and commit it if the block succeeds."""
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        version = Version(self.root, f"{number:08d}_{label}_{uuid.uuid4().hex[:12]}")
        yield version
        self._files.create_text(
            f"{version.path}/{_COMMIT_MARKER}", json.dumps(version.notes)
        )


class StoredTable:
    """A Parquet table whose writes are atomic and touch only the partitions that they change.

    ``partition_by`` is an expression giving each row's partition as a date, number or simple
    string; readers do not need it. ``rebalance`` adds a shuffle so that small partitions get one
    file each and large ones get many. A write's ``label`` identifies the load or batch, so that a
    resumed job can skip committed work. If ``schema`` is given, the table reads as empty until its
    first write.

    ``merge`` enables merge-on-read: writers append changes instead of rewriting rows. The function
    must reduce any subset of the rows to their net effect, and is applied on read and compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        rebalance: bool = True,
        schema: StructType | str | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._files = FileSystem(spark, self._folder.root)
        self._partition = None if partition_by is None else partition_by.cast("string")
        self._rebalance = rebalance
        self._schema = schema
        self._merge = merge
        self._own_versions: list[Version] = []

    def writes(self) -> int:
        """Return the number of committed writes."""
        latest = self._folder.latest()
        return latest.number if latest else 0

    def last_label(self) -> str | None:
        """Return the label of the last write, or None if there is none."""
        latest = self._folder.latest()
        return latest.label if latest else None

    def progress(self) -> dict:
        """Return the job progress metadata committed with the last write."""
        latest = self._folder.latest()
        return latest.notes.get("progress", {}) if latest else {}

    def partitions(self) -> list[str]:
        """Return all partition names, including partitions emptied by an overwrite."""
        return sorted(self._contents())

    def last_partitions(self) -> list[str]:
        """Return the partitions that received rows in the last write."""
        latest = self._folder.latest()
        return sorted(
            name
            for name, folders in self._contents().items()
            if folders and folders[-1].startswith(latest.name)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions of ``df``, collecting only their names to the driver."""
        return sorted(row[0] for row in df.select(self._partition).distinct().collect())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        return self._merge(self._read(partitions))

    def read_last_write(self, partitions: Iterable[str]) -> DataFrame:
        """Read the rows that the last write added to the given partitions."""
        return self._read(partitions, from_last_write=True)

    def read_earlier_writes(self, partitions: Iterable[str]) -> DataFrame:
        """Read the current rows of the given partitions, excluding the last write."""
        return self._read(partitions, from_last_write=False)

    def replace(self, df: DataFrame, label: str = "full") -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, label, kept={})

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str], label: str
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving other partitions unchanged."""
        self._write(
            df, label, kept=self._contents() | {name: [] for name in partitions}
        )

    def append(self, df: DataFrame, label: str, **progress) -> None:
        """Append ``df`` to the table and record ``progress`` in the same commit."""
        self._write(df, label, self._contents(), **progress)

    def compact(self, max_writes: int = 32) -> None:
        """Compact the small writes in each partition that has more than ``max_writes`` writes.

        Compaction is size-tiered: a write is skipped until the smaller ones add up to half its
        size, so a row is rewritten only a logarithmic number of times.
        """
        manifest, to_compact = self._contents(), set()
        for folders in manifest.values():
            if len(folders) > max_writes:
                to_compact.update(self._small_among(folders))
        if to_compact:
            kept = {
                name: [f for f in paths if f not in to_compact]
                for name, paths in manifest.items()
            }
            df = self._merge(
                self._read_folders(self._folder.latest(), sorted(to_compact))
            )
            self._write(
                df.hint("rebalance"), self.last_label(), kept, **self.progress()
            )

    def _small_among(self, folders: list[str]) -> list[str]:
        by_size = sorted(
            (self._files.size_of(f"{self._folder.root}/{f}"), f) for f in folders
        )
        count = cumulative_size = 0
        for rank, (size, _) in enumerate(by_size, start=1):
            count = rank if size <= 2 * cumulative_size else count
            cumulative_size += size
        return [folder for _, folder in by_size[:count]]

    def _contents(self) -> dict[str, list[str]]:
        latest = self._folder.latest()
        return latest.notes["partitions"] if latest else {}

    def _read(
        self, partitions: Iterable[str] | None, from_last_write: bool | None = None
    ) -> DataFrame:
        latest = self._folder.latest()
        manifest = latest.notes["partitions"] if latest else {}
        folders = [
            folder
            for name in sorted(manifest if partitions is None else set(partitions))
            for folder in manifest.get(name, [])
            if from_last_write in (None, folder.startswith(latest.name))
        ]
        return self._read_folders(latest, folders)

    def _read_folders(self, latest: Version | None, folders: list[str]) -> DataFrame:
        if latest is None and self._schema is None:
            raise FileNotFoundError(f"no table has been written to {self._folder.root}")
        schema = StructType.fromJson(latest.notes["schema"]) if latest else self._schema
        paths = [f"{self._folder.root}/{folder}" for folder in folders]
        df = self._spark.read.schema(schema).parquet(*paths)
        # limit(0) lets the optimizer prune downstream joins and unions on the empty relation.
        return df if paths else df.limit(0)

    def _write(
        self, df: DataFrame, label: str, kept: dict[str, list[str]], **progress
    ) -> None:
        with self._folder.new_version(label) as version:
            for name, folder in self._write_files(df, version).items():
                kept.setdefault(name, []).append(folder)
            version.notes.update(
                schema=df.schema.jsonValue(), partitions=kept, progress=progress
            )
        self._own_versions.append(version)
        self._drop_superseded()

    def _write_files(self, df: DataFrame, version: Version) -> dict[str, str]:
        """Write ``df`` and return a mapping from each partition to its new folder."""
        if self._partition is None:
            df.write.parquet(version.path)
            return {_UNPARTITIONED: version.name}
        df = df.withColumn(_PART, self._partition)
        if self._rebalance:
            df = df.hint("rebalance", _PART)
        df.write.partitionBy(_PART).parquet(version.path)
        return {
            name.removeprefix(f"{_PART}="): f"{version.name}/{name}"
            for name in self._files.names_in(version.path)
            if name.startswith(f"{_PART}=")
        }

    def _drop_superseded(self) -> None:
        """Delete this writer's versions that its last two versions no longer reference.

        This limits storage growth in long-running streams. Versions from earlier runs are retained.
        """
        recent = self._own_versions[-2:]
        in_use = {version.name for version in recent} | {
            folder.partition("/")[0]
            for version in recent
            for folders in version.notes["partitions"].values()
            for folder in folders
        }
        for version in self._own_versions:
            if version.name not in in_use:
                self._files.remove_own(version.path)
        self._own_versions = [
            version for version in self._own_versions if version.name in in_use
        ]
