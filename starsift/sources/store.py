"""Versioned output directories with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a failure in between
loses the table. Instead, jobs write to a new version directory and then commit a small manifest
that lists the current entries::

    dataset/
        _manifests/000002.json      {"split=train": "v000001-3fa2/split=train",
        v000001-3fa2/split=train/    "split=test": "v000002-9c1e/split=test"}
        v000001-3fa2/split=test/
        v000002-9c1e/split=test/

No data is moved or deleted, so this also works on object stores.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.bounded import create_small_dataframe
from starsift.sources import files

_VERSION_FOLDER = re.compile("v([0-9]{6,})-[0-9a-f]{8}")


@dataclass(frozen=True)
class VersionedStore:
    """A manifest-based store of entries (tables, partitions or files) under one root directory."""

    spark: SparkSession
    root: str

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been published.

        A long-running stream creates too many manifests to list, so the latest is found by binary search.
        """
        limit = 1
        while self._has(limit):
            limit *= 2
        return bisect_left(
            range(1, limit),
            True,
            lo=limit // 2,
            key=lambda version: not self._has(version),
        )

    def exists(self) -> bool:
        return self._has(1)

    def entries(self) -> dict[str, str]:
        """Return the path of each current entry, keyed by name."""
        return {
            name: f"{self.root}/{path}"
            for name, path in self._listed(self.version()).items()
        }

    def superseded(self) -> list[str]:
        """Return the unreferenced directories left by past versions and failed writes.

        They are safe to delete once all readers that started before the latest commit have finished.
        """
        version = self.version()
        referenced_dirs = {
            path.partition("/")[0] for path in self._listed(version).values()
        }
        matches = filter(
            None, map(_VERSION_FOLDER.fullmatch, files.list_dir(self.spark, self.root))
        )
        return [
            f"{self.root}/{m[0]}"
            for m in matches
            if int(m[1]) <= version and m[0] not in referenced_dirs
        ]

    @contextmanager
    def publish(self, keep_others: bool = False) -> Iterator[str]:
        """Yield a new version directory to write to, and commit its children as entries on exit.

        They replace all entries or, with ``keep_others``, only those of the same name. Nothing is
        committed if the block raises or another writer has published in the meantime. Only one of two
        concurrent commits succeeds, except on object stores without an atomic rename.
        """
        base_version = self.version()
        dir_name = f"v{base_version + 1:06d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{dir_name}"
        manifest = self._listed(base_version) if keep_others else {}
        for name in files.list_dir(self.spark, f"{self.root}/{dir_name}"):
            manifest[name] = f"{dir_name}/{name}"
        files.write_json(
            self.spark, self._manifest(base_version + 1), manifest, replace=False
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with the given rows."""
        with self.publish() as version_dir:
            df.write.parquet(f"{version_dir}/rows")

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Append rows idempotently, returning False if ``load_id`` is already in the table."""
        if load_id in self.entries():
            return False
        with self.publish(keep_others=True) as version_dir:
            df.write.parquet(f"{version_dir}/{load_id}")
        return True

    def read(
        self, schema: StructType | str | None = None, names: Iterable[str] | None = None
    ) -> DataFrame:
        """Read all entries or the named ones. Given a schema and no entries, return an empty DataFrame."""
        entries = self.entries()
        paths = (
            list(entries.values())
            if names is None
            else [entries[name] for name in names]
        )
        if paths:
            reader = (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            )
            return reader.parquet(*paths)
        if schema is None:
            raise FileNotFoundError(f"Nothing is published in {self.root}.")
        return create_small_dataframe(self.spark, [], schema)

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:06d}.json"

    def _has(self, version: int) -> bool:
        # Check the root first: HDFS raises an error when a path's ancestor is a file.
        return not files.is_file(self.spark, self.root) and files.exists(
            self.spark, self._manifest(version)
        )

    def _listed(self, version: int) -> dict[str, str]:
        return files.read_json(self.spark, self._manifest(version)) if version else {}
