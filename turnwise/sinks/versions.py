"""Versioned output directories with atomic commits.

A job writes its outputs to a new version directory and then commits it with one small file.
Readers follow the commit log, so a failed job leaves the previous version current and a successful
rerun replaces all outputs atomically. Nothing is deleted: superseded versions are left to the
storage retention policy. A directory supports only one writer at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from turnwise.kernels.files import resolve_uri
from turnwise.session import run_concurrently, qualify_path, scratch


@dataclass
class OutputVersion:
    """The outputs of one run and their commit metadata (`notes`).

    Outputs listed in `fixed` are unversioned documents stored next to the version directories.
    Each run overwrites them file by file.
    """

    spark: SparkSession
    folder: str
    notes: dict[str, Any] = field(default_factory=dict)
    fixed: Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def path(self, output: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder.rpartition('/')[0] if output in self.fixed else self.folder}/{output}"

    def table(self, output: str) -> DataFrame:
        """Read an output that was written as a Parquet table."""
        return self.spark.read.parquet(self.path(output))

    def write(
        self, tables: Mapping[str, DataFrame], *other_writes: Callable[[], Any]
    ) -> None:
        """Write the named Parquet tables concurrently with any other writes."""
        table_writes = [
            partial(df.write.parquet, self.path(output))
            for output, df in tables.items()
        ]
        run_concurrently(self.spark, *other_writes, *table_writes)


class VersionedDirectory:
    """A directory of output versions, with a commit log that records which are complete."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self._system, self._log = resolve_uri(f"{self.folder}/_commits")
        self._last_seen = 0

    def _commit_file(self, version_number: int) -> str:
        return f"{self._log}/{version_number:08d}.json"

    def _read(self, version_number: int) -> OutputVersion:
        with self._system.open_input_stream(
            self._commit_file(version_number)
        ) as stream:
            commit = json.loads(stream.read())
        return OutputVersion(
            self.spark,
            f"{self.folder}/{commit['version']}",
            commit["notes"],
            commit["fixed"],
        )

    @staticmethod
    def number_of(name: str) -> int:
        return int(name.removeprefix("v").partition("-")[0])

    def number(self) -> int:
        """Count committed versions. Commit numbers are contiguous, so exponential search avoids a directory listing."""
        step = 1
        while step:
            if self._system.get_file_info(
                self._commit_file(self._last_seen + step)
            ).is_file:
                self._last_seen, step = self._last_seen + step, 2 * step
            else:
                step //= 2
        return self._last_seen

    def committed(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        return [self._read(i + 1).name for i in range(self.number())]

    def current(self) -> OutputVersion | None:
        """Return the latest committed version, or None if there are no commits."""
        return self._read(version_number) if (version_number := self.number()) else None

    @contextmanager
    def new_version(self, fixed: Sequence[str] = ()) -> Iterator[OutputVersion]:
        """Yield a new version to write to, and commit it only if the block exits without an error."""
        previous_number = self.number()
        version = OutputVersion(
            self.spark,
            f"{self.folder}/v{previous_number + 1:08d}-{uuid.uuid4().hex[:8]}",
            fixed=fixed,
        )
        yield version
        if self.number() != previous_number:
            raise RuntimeError(
                f"another job committed to {self.folder} while this one ran"
            )
        self._system.create_dir(self._log)
        pending_path = f"{self._log}/{version.name}.pending"
        with self._system.open_output_stream(pending_path) as stream:
            stream.write(
                json.dumps(
                    {"version": version.name, "notes": version.notes, "fixed": fixed}
                ).encode()
            )
        self._system.move(pending_path, self._commit_file(previous_number + 1))


@contextmanager
def job_run(
    spark: SparkSession, folder: str | os.PathLike, fixed: Sequence[str] = ()
) -> Iterator[OutputVersion]:
    """Yield a new output version for a job, and delete the job's materialized intermediate tables on exit."""
    with scratch(spark), VersionedDirectory(spark, folder).new_version(
        fixed
    ) as version:
        yield version


def publish(folder: str | os.PathLike, **tables: DataFrame) -> OutputVersion:
    """Commit the given tables as a new version that supersedes the current outputs in `folder`."""
    spark = next(iter(tables.values())).sparkSession
    with VersionedDirectory(spark, folder).new_version() as version:
        version.write(tables)
    return version
