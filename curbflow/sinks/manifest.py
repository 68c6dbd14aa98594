"""A small JSON manifest on shared storage with atomic updates. Concurrent writers are not supported."""

import json
import uuid

from pyspark.sql import SparkSession

from curbflow.folders import Folder


class Manifest:
    """Stores full snapshots numbered from 1, so binary search finds the latest version without a directory listing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, f"{path}/_manifest"
        self.version = 0
        self._content = {}
        self._is_writer = False

    def read(self) -> dict:
        if not self._is_writer and (latest_version := self._newest()) != self.version:
            self.version, self._content = latest_version, json.loads(
                self._file(latest_version).read_text()
            )
        return self._content

    def update(self, **changes) -> None:
        content = {**self.read(), **changes}
        temp_file = self._file(f"draft-{uuid.uuid4().hex}")
        temp_file.write_text(json.dumps(content))
        temp_file.rename(self._file(self.version + 1))
        self.version, self._content, self._is_writer = self.version + 1, content, True

    def _newest(self) -> int:
        latest_version, step = self.version, 1
        while self._file(latest_version + step).exists():
            latest_version = latest_version + step
            step = 2 * step
        while step := step // 2:
            latest_version += step * self._file(latest_version + step).exists()
        return latest_version

    def _file(self, name: int | str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}.json")
