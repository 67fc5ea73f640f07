"""Crash-safe table storage on any Hadoop-compatible file system.

Each write goes to a new directory under the table path and is committed once Spark writes its ``_SUCCESS``
marker. Nothing is renamed or overwritten, so readers never see a failed write. Each table supports only
one writer at a time.
"""

import hashlib
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorewatch.session import create_local_df

Schema = str | StructType

# Compaction merges MERGED_PARTS parts of one level into one of the next, rewriting a row at most MAX_MERGES times.
MERGED_PARTS = 16
MAX_MERGES = 2
# Factor by which the number of parts grows at each step when scanning back from the end of a table.
TAIL_GROWTH = 4

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    "csv": {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class Folder:
    """A directory whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _locate(self, child: str = ""):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{child}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this directory that match a glob pattern."""
        fs, path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or ()
        )


def fingerprint_input_files(rows: DataFrame) -> str:
    """Return a hash that changes whenever an input file of ``rows`` is added, removed or rewritten."""
    jvm = rows.sparkSession._jvm
    digest = hashlib.sha256()
    for uri in sorted(rows.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        status = path.getFileSystem(
            rows.sparkSession._jsc.hadoopConfiguration()
        ).getFileStatus(path)
        digest.update(
            f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()[:32]


class _CommittedTable(Folder, ABC):
    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path)
        self.file_format = file_format

    def commits(self, label: str = "*") -> dict[str, str]:
        """Return the directories of committed writes, keyed by label."""
        names = (
            marker.split("/")[-2] for marker in self.matches(f"{label}~*/_SUCCESS")
        )
        return {name.rpartition("~")[0]: f"{self.path}/{name}" for name in names}

    def exists(self) -> bool:
        return bool(self.commits())

    def read_with_sizes(self, schema: str) -> DataFrame:
        """Read the table with a ``file_bytes`` column holding the size of each row's source file."""
        if not self.exists():
            return create_local_df(self.spark, [], f"{schema}, file_bytes bigint")
        return self.read(schema).selectExpr("*", "_metadata.file_size AS file_bytes")

    @abstractmethod
    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read the table. If it does not exist and a schema is given, return an empty DataFrame."""

    def _commit(
        self, rows: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> str:
        commit_dir = f"{self.path}/{label}~{uuid.uuid4().hex[:12]}"
        writer = rows.write.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).save(commit_dir)
        return commit_dir

    def _load(self, commit_dirs: list[str], schema: Schema | None) -> DataFrame:
        if not commit_dirs:
            if schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        return (reader if schema is None else reader.schema(schema)).load(commit_dirs)


class SnapshotTable(_CommittedTable):
    """A versioned table that is fully replaced on each write. Readers see the highest committed version."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path, file_format)
        self._own_folders: list[str] = []

    def version(self) -> int | None:
        """Return the current version, or None if the table has never been written."""
        return max(map(int, self.commits()), default=None)

    def has(self, version: int) -> bool:
        return bool(self.commits(f"{version:010d}"))

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Commit ``rows`` as the next version and return the stored snapshot.

        Writing an explicit ``version`` is idempotent: if it already exists, it is left unchanged.
        """
        if version is None:
            current_version = self.version()
            version = 0 if current_version is None else current_version + 1
        elif self.has(version):
            return self.read(rows.schema, version)
        self._own_folders.append(self._commit(rows, f"{version:010d}", partition_by))
        return self._load(self._own_folders[-1:], rows.schema)

    def read(
        self, schema: Schema | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or given version. If it is missing and a schema is given, return an empty DataFrame."""
        commits = self.commits("*" if version is None else f"{version:010d}")
        return self._load([commits[max(commits)]] if commits else [], schema)

    def discard_own_superseded(self, keep: int = 3) -> None:
        """Delete all but the last ``keep`` versions written by this instance. Streams call this after each batch."""
        while len(self._own_folders) > keep:
            fs, path = Folder(self.spark, self._own_folders.pop(0))._locate()
            fs.delete(path, True)


class AppendTable(_CommittedTable):
    """An append-only table of labelled parts. Each label is appended at most once.

    A compacted part is labelled ``FIRST+LAST`` and supersedes all parts with labels in that inclusive range.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path, file_format)
        # Directories written by this instance, indexed by compaction level and then by label.
        self._own: list[dict[str, str]] = [{} for _ in range(MAX_MERGES + 1)]
        self._superseded: list[str] = []
        self._schema: StructType | None = None

    def has(self, label: str) -> bool:
        return bool(self.commits(label))

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` unless the label is already committed, and return the stored part."""
        label, self._schema = label or uuid.uuid4().hex, rows.schema
        commit_dir = self.commits(label).get(label)
        if commit_dir is None:
            commit_dir = self._own[0][label] = self._commit(rows, label)
        return self._load([commit_dir], rows.schema)

    def _parts(self, label: str = "*") -> list[str]:
        """Return the directories of the parts that have not been superseded by compaction."""
        spans = [
            (name.split("+")[0], name.split("+")[-1], path)
            for name, path in self.commits(label).items()
        ]
        active_dirs, max_covered_label = [], ""
        # Sort by first label, breaking ties in favour of the widest range.
        for _, last_label, path in sorted(
            sorted(spans, reverse=True), key=lambda span: span[0]
        ):
            if last_label > max_covered_label:
                active_dirs.append(path)
                max_covered_label = last_label
        return active_dirs

    def _finished_at(self, commit_dir: str) -> int:
        fs, path = Folder(self.spark, commit_dir)._locate("_SUCCESS")
        return fs.getFileStatus(path).getModificationTime()

    def read(self, schema: Schema | None = None, label: str = "*") -> DataFrame:
        """Read the parts whose label matches a glob pattern (all by default).

        If none match and a schema is given, return an empty DataFrame.
        """
        return self._load(self._parts(label), schema)

    def tails(self, schema: Schema | None = None) -> Iterator[DataFrame]:
        """Yield progressively larger sets of the most recently committed parts, ending with the full table."""
        commit_dirs = sorted(self._parts(), key=self._finished_at)
        num_parts = TAIL_GROWTH
        while num_parts < len(commit_dirs):
            yield self._load(commit_dirs[-num_parts:], schema)
            num_parts *= TAIL_GROWTH
        yield self._load(commit_dirs, schema)

    def merge_own(self) -> None:
        """Compact the parts appended by this instance.

        Labels must have been appended in ascending order and must never be appended again. Superseded parts are
        retained until the next compaction for readers that have already listed them.
        """
        if len(self._own[0]) < MERGED_PARTS:
            return
        while self._superseded:
            fs, path = Folder(self.spark, self._superseded.pop())._locate()
            fs.delete(path, True)
        for parts, next_level in pairwise(self._own):
            if len(parts) >= MERGED_PARTS:
                label = f"{min(parts).split('+')[0]}+{max(parts).split('+')[-1]}"
                next_level[label] = self._commit(
                    self._load(list(parts.values()), self._schema).hint("rebalance"),
                    label,
                )
                self._superseded += parts.values()
                parts.clear()
