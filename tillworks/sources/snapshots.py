"""A versioned Parquet table with atomic overwrites and appends, so readers never see a partial write."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.filesystem import (
    highest_number,
    path_exists,
    read_text,
    rename,
    require_paths_absent,
    write_text,
)
from tillworks.sources.formats import PARQUET
from tillworks.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class Version:
    """Manifest of a table version: its data directories, oldest first, and the last committed micro-batch."""

    number: int = -1
    parts: Sequence[str] = ()
    stream_id: str | None = None
    batch: int = -1


@dataclass(frozen=True)
class SnapshotTable:
    """A table where each write creates a new data directory and commits it with a numbered manifest file.

    An interrupted write leaves an orphaned directory. Data is never overwritten or deleted.
    Directories not referenced by the current version can be removed once their readers have finished;
    referenced directories must be retained regardless of age. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    stream_batch: tuple[str, int] | None = None

    def for_batch(self, stream_id: str, batch_id: int) -> "SnapshotTable":
        """Return a handle to this table whose commits record the given micro-batch as processed."""
        return replace(self, stream_batch=(stream_id, batch_id))

    def current(self) -> Version:
        """Return the latest committed version. The pointer file avoids a directory listing but may be stale."""
        pointer = read_text(self.spark, self._file("latest"), strict=False) or ""
        version_number = (
            int(pointer)
            if pointer.isdigit()
            else highest_number(self.spark, self._file(""))
        )
        while path_exists(self.spark, self._file(version_number + 1)):
            version_number += 1
        return (
            Version(**json.loads(read_text(self.spark, self._file(version_number))))
            if version_number >= 0
            else Version()
        )

    def version(self) -> int:
        """Return the current version number, or -1 before the first commit."""
        return self.current().number

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot (empty before the first commit), or only the data directories in `parts`."""
        paths = [
            f"{self.path}/{part}"
            for part in (self.current().parts if parts is None else parts)
        ]
        return (
            PARQUET.read(self.spark, paths, self.schema)
            if paths
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def commit(self, df: DataFrame) -> None:
        """Commit a new version that replaces the table contents with `df`."""
        self._add(replace(self.current(), parts=()), df)

    def append(self, df: DataFrame) -> None:
        """Append `df` as a new data directory, leaving existing data unchanged."""
        self._add(self.current(), df)

    def _add(self, base_version: Version, df: DataFrame) -> None:
        version_number = base_version.number + 1
        part = f"{version_number:010d}-{uuid.uuid4().hex}"
        PARQUET.write(df, f"{self.path}/{part}")

        new_version = Version(
            version_number,
            [*base_version.parts, part],
            *(self.stream_batch or (base_version.stream_id, base_version.batch)),
        )
        write_text(
            self.spark, self._file(f"draft-{part}"), json.dumps(asdict(new_version))
        )
        require_paths_absent(self.spark, self._file(version_number))
        rename(self.spark, self._file(f"draft-{part}"), self._file(version_number))
        write_text(self.spark, self._file("latest"), str(version_number))
        if self.current() != new_version:
            raise RuntimeError(
                f"version {version_number} of {self.path} was committed but is not the current one"
            )

    def _file(self, name: int | str) -> str:
        return f"{self.path}/_versions/{name}"
