"""A commit log of small, sequentially numbered JSON records, each written atomically."""

import json
from typing import Any

from pyspark.sql import SparkSession

from hireledger.errors import ConcurrentWriteError
from hireledger.folders import Folder

COMMITS = "_commits"


class CommitLog:
    """The commit log under ``<path>/_commits``. ``latest`` is the last commit seen on open or published since."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._folder = Folder(spark, f"{path}/{COMMITS}")
        self._number = max(
            (int(name[:-5]) for name in self._folder.names() if name.endswith(".json")),
            default=0,
        )
        self.latest: dict[str, Any] | None = (
            json.loads(self._folder.read(f"{self._number:010d}.json"))
            if self._number
            else None
        )

    def publish(self, record: dict[str, Any]) -> None:
        """Append the next commit. Raises ``ConcurrentWriteError`` if another writer committed first."""
        if not self._folder.add(f"{self._number + 1:010d}.json", json.dumps(record)):
            raise ConcurrentWriteError(
                f"{self._path} was changed by another job; run this one again"
            )
        self._number += 1
        self.latest = record
