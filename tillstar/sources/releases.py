"""Tables that are published together, in numbered releases.

Each table is written to a new folder that nobody reads yet. A release is a small
file that names the folder of every table; creating it under the next number
publishes all of them at once, and the highest number is the current release. So a
stop at any moment leaves the last release as it was, readers never see tables of
two releases, and earlier releases stay readable. On object storage nothing is
copied, since only the small file is renamed.

One writer at a time: a second one that publishes under the same number fails.
Earlier releases are kept until you remove them; ``unused`` lists the folders that
none of the latest releases names.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.sinks import _delete_own, _fs, path_exists, rename

RELEASES = "_releases"


class Releases:
    """The releases of the tables below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.log = posixpath.join(self.folder, RELEASES)

    def _names(self, folder: str) -> list[str]:
        fs, path, _ = _fs(self.spark, folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def numbers(self) -> list[int]:
        """All releases, oldest first."""
        return [int(n.removesuffix(".json")) for n in self._names(self.log) if n.removesuffix(".json").isdigit()]

    def paths(self, number: int | None = None) -> dict[str, str]:
        """The folder of every table in a release, by default the current one; none before the first."""
        numbers = self.numbers()
        if number is None and not numbers:
            return {}
        fs, path, jvm = _fs(self.spark, posixpath.join(self.log, f"{numbers[-1] if number is None else number:08d}.json"))
        stream = fs.open(path)
        try:
            held = json.loads(bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream)))
        finally:
            stream.close()
        return {table: posixpath.join(self.folder, where) for table, where in held.items()}

    def read(self, table: str, number: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.paths(number)[table])

    def write(self, table: str, rows: DataFrame, state: str = "") -> str:
        """Write a table for the next release and return its folder.

        ``state`` identifies what the rows are made from. If a run that stopped before it
        could publish has written the table from the same state, that copy is taken.
        """
        if state:
            published = {path for n in self.numbers() for path in self.paths(n).values()}
            for name in self._names(posixpath.join(self.folder, table)):
                path = posixpath.join(self.folder, table, name)
                if name.startswith(f"{state}-") and path not in published and path_exists(self.spark, f"{path}/_SUCCESS"):
                    return path
        path = posixpath.join(self.folder, table, f"{state or 'rows'}-{uuid.uuid4().hex}")
        try:
            rows.write.parquet(path)
        except Exception:
            _delete_own(self.spark, path)
            raise
        return path

    def publish(self, written: Mapping[str, str]) -> int:
        """Make written tables current, all at once; the other tables stay as they are."""
        numbers = self.numbers()
        number = numbers[-1] + 1 if numbers else 1
        paths = self.paths() | dict(written)
        text = json.dumps({table: posixpath.relpath(path, self.folder) for table, path in sorted(paths.items())}, indent=1)
        target, draft = posixpath.join(self.log, f"{number:08d}.json"), posixpath.join(self.log, f"draft-{uuid.uuid4().hex}")
        fs, path, _ = _fs(self.spark, draft)
        out = fs.create(path, False)
        out.write(bytearray(text.encode()))
        out.close()
        if path_exists(self.spark, target):
            _delete_own(self.spark, draft)
            raise FileExistsError(f"another run has published release {number} of {self.folder}")
        rename(self.spark, draft, target)
        return number

    def unused(self, keep: int) -> list[str]:
        """Folders of tables that none of the latest ``keep`` releases names."""
        used = {path for n in self.numbers()[-keep:] for path in self.paths(n).values()}
        tables = {table for n in self.numbers() for table in self.paths(n)}
        held = [posixpath.join(self.folder, table, name) for table in sorted(tables) for name in self._names(f"{self.folder}/{table}")]
        return [path for path in held if path not in used]
