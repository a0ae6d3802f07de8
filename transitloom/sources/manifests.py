"""Versioned manifests for a store. The highest version defines the store's current contents.

    <folder>/<version>.json  created exclusively and atomically, so each version has one writer
    <folder>/newest          a hint containing the last published version

The hint may be stale, partially written or missing; it only lets readers skip a directory listing.
"""

import json
from contextlib import suppress

from py4j.protocol import Py4JJavaError

from transitloom.files import SharedPath


class ManifestLog:
    """A log of versioned manifests in a directory, which need not exist yet."""

    def __init__(self, folder: SharedPath):
        self._folder = folder
        self._hint = folder / "newest"

    def newest(self) -> dict:
        """Return the latest manifest, or an empty dict. The cost is independent of log length."""
        version = self._hinted() or self._listed()
        while self._file(version + 1).exists():
            version += 1
        return json.loads(self._file(version).read_text()) if version else {}

    def publish(self, version: int, manifest: dict) -> None:
        """Commit a manifest. If writers race for a version, all but one get `FileExistsError`."""
        self._file(version).publish_text(json.dumps(manifest))
        with suppress(Py4JJavaError):
            self._hint.write_text(str(version), overwrite=True)

    def _file(self, version: int) -> SharedPath:
        return self._folder / f"{version:010d}.json"

    def _hinted(self) -> int:
        with suppress(Py4JJavaError, ValueError):
            version = int(self._hint.read_text())
            if self._file(version).exists():
                return version
        return 0

    def _listed(self) -> int:
        manifest_names = [
            name for name in self._folder.names() if name.endswith(".json")
        ]
        return int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
