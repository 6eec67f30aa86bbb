"""A versioned Parquet table with atomic commits.

Overwriting a Parquet directory exposes partial results to readers, and loses the table if the job fails. Instead, a
write only adds files under ``data/``, then publishes a small manifest under ``commits/`` listing the files of the
new version. Files not listed in any manifest, such as orphans from a failed write, are never read.

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Container, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.instants import monotonic_now_micros
from tallyhouse.session import COMPACT_PARQUET_OPTIONS
from tallyhouse.sources.files import Folder, written_file_registry


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table.

    ``files`` maps each file path to its size, ``notes`` holds writer-defined metadata, and ``labels`` maps every
    label published so far to its version number.
    """

    number: int
    schema: dict[str, Any]
    files: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    labels: dict[str, int] = field(default_factory=dict)

    @staticmethod
    def before_first() -> TableVersion:
        return TableVersion(0, StructType().jsonValue())

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    def files_except(self, excluded_paths: Container[str]) -> dict[str, int]:
        return {
            path: size
            for path, size in self.files.items()
            if path not in excluded_paths
        }

    def with_columns_of(self, schema: StructType) -> TableVersion:
        """Return a copy with the same files and any new columns in ``schema`` appended to its schema."""
        existing_names = {column["name"] for column in self.schema["fields"]}
        new_fields = [
            column.jsonValue() for column in schema if column.name not in existing_names
        ]
        return replace(
            self, schema=self.schema | {"fields": self.schema["fields"] + new_fields}
        )


class Table:
    """A versioned table stored in one directory. It is created when its first version is published.

    The ``on_write`` hook is applied to rows before they are written to data files, and can observe or fail the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_write: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self._on_write = on_write or (lambda df: df)
        self.folder = Folder(spark, path)
        self._commits = self.folder / "commits"
        self._last_seen: TableVersion | None = None

    def version(self, number: int) -> TableVersion:
        cached = self._last_seen
        if cached and cached.number == number:
            return cached
        return TableVersion(**json.loads(self._commits.read(_commit_file_name(number))))

    def latest(self) -> TableVersion | None:
        """Return the current version, or None if no version has been published."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing every commit.
        number = self._last_seen.number if self._last_seen else 0
        step = 1
        while step:
            if self._commits.holds(_commit_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = latest_version = self.version(number) if number else None
        return latest_version

    def current(self) -> TableVersion:
        """Return the current version, raising ``FileNotFoundError`` if the table does not exist."""
        if (version := self.latest()) is None:
            raise FileNotFoundError(
                f"no table has been published at {self.folder.path}"
            )
        return version

    def labelled(self, label: str) -> TableVersion | None:
        """Return the version published under ``label``, if any. Restarted jobs use this to detect completed work."""
        latest = self.latest()
        return (
            self.version(latest.labels[label])
            if latest and label in latest.labels
            else None
        )

    def read(
        self, version: TableVersion | None = None, files: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default) or a subset of its files. Later writes don't affect the result.

        Columns added after a file was written are null for that file's rows.
        """
        version = version or self.current()
        return self.spark.read.schema(version.struct).parquet(
            *sorted(version.files if files is None else files)
        )

    def files_added_by(self, number: int) -> set[str]:
        """Return the files that are in the given version but not in the previous one."""
        previous_files = self.version(number - 1).files if number > 1 else {}
        return self.version(number).files.keys() - previous_files

    def write_files(
        self, df: DataFrame, folder_by: str | None = None, **options: Any
    ) -> dict[str, int]:
        """Write rows to new data files, which are not visible to readers until published.

        ``folder_by`` is the partition column. It is not stored in the files, and later writes append to the same
        partition directories. ``options`` are passed to the Parquet writer.
        """
        data_dir = self.folder / "data"
        write_id = uuid.uuid4().hex
        df = self._on_write(df)
        options = COMPACT_PARQUET_OPTIONS | options
        if folder_by is None:
            df.write.options(**options).parquet(f"{data_dir.path}/{write_id}")
            return written_file_registry.add(data_dir, f"{write_id}/part-*")
        writer = df.withColumn("write", F.lit(write_id)).write.options(**options)
        writer.parquet(data_dir.path, "append", partitionBy=[folder_by, "write"])
        return written_file_registry.add(
            data_dir, f"{folder_by}=*/write={write_id}/part-*"
        )

    def write_aside(self, df: DataFrame) -> str:
        """Write sidecar data that is too large for a version's ``notes``, and return the path to record there."""
        sidecar_path = self.new_aside()
        df.write.parquet(sidecar_path)
        return sidecar_path

    def new_aside(self) -> str:
        """Return a unique directory path for sidecar data."""
        return f"{self.folder.path}/aside/{uuid.uuid4().hex}"

    def publish(
        self,
        base: TableVersion | None,
        schema: StructType,
        files: Mapping[str, int],
        label: str | None = None,
        **notes: Any,
    ) -> TableVersion:
        """Commit ``files`` as the version after ``base``. Metadata is inherited from ``base`` unless overridden."""
        base = base or TableVersion.before_first()
        number = base.number + 1
        labels = base.labels | {label: number} if label else base.labels
        notes["published_at"] = monotonic_now_micros(base.notes.get("published_at"))
        version = TableVersion(
            number, schema.jsonValue(), dict(files), base.notes | notes, labels
        )
        self._commits.publish(
            _commit_file_name(number), json.dumps(vars(version)).encode()
        )
        self._last_seen = version
        return version

    def annotate(self, base: TableVersion, **notes: Any) -> TableVersion:
        """Publish a metadata-only version with the same data files and updated ``notes``."""
        return self.publish(base, base.struct, base.files, **notes)

    def overwrite(self, df: DataFrame, **notes: Any) -> TableVersion:
        """Publish a version that replaces the table's contents with ``df``."""
        return self.publish(self.latest(), df.schema, self.write_files(df), **notes)

    def append(self, df: DataFrame, **notes: Any) -> TableVersion:
        """Publish a version that appends ``df`` to the table."""
        base = self.latest()
        return self.publish(
            base,
            df.schema,
            (base.files if base else {}) | self.write_files(df),
            **notes,
        )

    def unreferenced_files(self, retention: timedelta = timedelta(0)) -> list[str]:
        """Return the table's own data files not referenced by any version that was current within ``retention``."""
        cutoff = monotonic_now_micros() - retention // timedelta(microseconds=1)
        version, referenced_files = self.latest(), set()
        while version:
            referenced_files.update(version.files)
            retain_previous = (
                version.number > 1 and version.notes.get("published_at", 0) > cutoff
            )
            version = self.version(version.number - 1) if retain_previous else None
        stored_files = self.folder.files("data/*/part-*") | self.folder.files(
            "data/*/write=*/part-*"
        )
        return sorted(
            {f"{self.folder.path}/{name}" for name in stored_files} - referenced_files
        )


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"
