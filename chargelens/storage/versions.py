"""Atomic publishing of plain Parquet data.

Data is only ever written to new folders. It becomes visible when a numbered manifest referencing
those folders is published, so readers see complete versions and a failed job needs no rollback.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from chargelens.errors import ConcurrentUpdate
from chargelens.storage import files


class VersionedFolder:
    """A folder of immutable data with manifests numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))

    def new_data_path(self, name: str) -> str:
        return f"{self.folder}/data/{name}-{uuid.uuid4().hex}"

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if nothing has been published.

        Uses exponential search, since a stream produces too many manifests to list on every call.
        """
        low, high = 0, 1
        while files.exists(self.spark, self._manifest_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._manifest_path(mid)):
                low = mid
            else:
                high = mid
        return low

    def manifest(self, version: int) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        """Publish ``manifest`` as ``version``, raising `ConcurrentUpdate` if that version exists."""
        staging_path = f"{self.folder}/manifests/_draft-{uuid.uuid4().hex}"
        files.create_text(self.spark, staging_path, json.dumps(manifest, indent=2))
        if not files.rename_if_absent(
            self.spark, staging_path, self._manifest_path(version)
        ):
            raise ConcurrentUpdate(
                f"Version {version} of {self.folder} is already published."
            )

    def unused_paths(self, keep_versions: int) -> list[str]:
        """Return the data paths not referenced by the latest ``keep_versions`` versions.

        These may be superseded, abandoned or still being written. Nothing is deleted here; expire
        them in the storage layer only when no writer and no reader of an older version is active.
        """
        latest = self.latest_version()
        retained_versions = range(max(latest - keep_versions, 0) + 1, latest + 1)
        manifests_json = json.dumps(
            [self.manifest(version) for version in retained_versions]
        )
        paths = (
            f"data/{name}"
            for name in files.list_names(self.spark, f"{self.folder}/data")
        )
        return [
            self.absolute(path)
            for path in paths
            if json.dumps(path) not in manifests_json
        ]

    def relative(self, path: str) -> str:
        """Make a qualified ``path`` relative if it is inside this folder, so the folder can be moved."""
        return path.removeprefix(f"{self.folder}/")

    def absolute(self, path: str) -> str:
        return f"{self.folder}/{path}" if path.startswith("data/") else path

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:010d}.json"
