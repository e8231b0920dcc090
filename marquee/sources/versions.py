"""Versioned storage that publishes results as immutable, numbered folders and never deletes them.

Each write goes to a new folder and is committed with a marker file. Readers only see committed folders, so a
failed job exposes no partial output and leaves existing data intact. No renames are needed, which makes this
safe on object stores. Assumes a single writer at a time.

Folders are bucketed into eras of a few dozen versions, so finding the latest never requires a full listing.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession

from marquee.sources.files import get_glob_listing

_PUBLISHED_MARKER = "_PUBLISHED"
_MANIFEST_FILE = "_manifest.json"
_ERA = 64
# The version number may be followed by "m<N>" (a merge of the versions starting at N) or "r" (a full compaction).
_PUBLISHED = re.compile(
    rf"/(version=(\d+)(?:m(\d+)|r)?-([a-z]+)-(\w*)-\w+)/{_PUBLISHED_MARKER}"
)

Manifest = dict[str, Any]


@dataclass(frozen=True)
class Version:
    """A published folder containing the writes numbered ``first`` through ``number``.

    ``label`` is the idempotency key of the write, and may be empty.
    """

    first: int
    number: int
    kind: str
    label: str
    folder: str


class VersionedFolder:
    """Manages the versions under a path on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(self._path(path)).toString()

    def newest_first(self, max_version: int | None = None) -> Iterator[Version]:
        """Yield published versions, newest first, optionally up to ``max_version``. Older eras are listed lazily."""
        for era in range(
            self._last_era() if max_version is None else max_version // _ERA, -1, -1
        ):
            yield from (
                version
                for version in reversed(self._listed(era))
                if max_version is None or version.number <= max_version
            )

    def newest(self, max_version: int | None = None) -> Version | None:
        """Return the latest published version, optionally up to ``max_version``."""
        return next(self.newest_first(max_version), None)

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return [*self.newest_first()][::-1]

    def labelled(self, label: str) -> Version | None:
        """Find the version with ``label``. Only recent versions are searched, as older writes are never replayed."""
        return next(
            (
                version
                for version in islice(self.newest_first(), _ERA)
                if version.label == label
            ),
            None,
        )

    def publish(
        self,
        kind: str,
        label: str,
        manifest: Manifest,
        write_fn: Callable[[str], object],
    ) -> Version:
        """Write a new folder with ``write_fn`` and publish it, unless a recent version already has ``label``."""
        if not re.fullmatch(r"\w*", label):
            raise ValueError(
                f"a label may hold only letters, digits and underscores, not {label!r}"
            )
        if label and (committed_version := self.labelled(label)):
            return committed_version
        number = latest.number + 1 if (latest := self.newest()) else 1
        return Version(
            number,
            number,
            kind,
            label,
            self._publish(number, f"-{kind}-{label}", manifest, write_fn),
        )

    def restate(
        self,
        versions: list[Version],
        kind: str,
        manifest: Manifest,
        write_fn: Callable[[str], object],
    ) -> None:
        """Compact consecutive versions into one folder that sorts directly after them and before any later writes."""
        self._publish(
            versions[-1].number,
            "r-full-" if kind == "full" else f"m{versions[0].first}-{kind}-",
            manifest,
            write_fn,
        )

    def manifest(self, version: Version) -> Manifest:
        """Read the manifest stored with ``version``."""
        stream = self._files.open(self._path(f"{version.folder}/{_MANIFEST_FILE}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def _last_era(self) -> int:
        def is_missing(era: int) -> bool:
            return not self.exists(f"{self.path}/era={era}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _listed(self, era: int) -> list[Version]:
        markers = get_glob_listing(
            self._spark, f"{self.path}/era={era}/version=*/{_PUBLISHED_MARKER}"
        )
        return [
            Version(
                int(first or number),
                int(number),
                kind,
                label,
                f"{self.path}/era={era}/{name}",
            )
            for name, number, first, kind, label in sorted(_PUBLISHED.findall(markers))
        ]

    def _publish(
        self,
        number: int,
        suffix: str,
        manifest: Manifest,
        write_fn: Callable[[str], object],
    ) -> str:
        folder = f"{self.path}/era={number // _ERA}/version={number:010d}{suffix}-{uuid.uuid4().hex[:8]}"
        write_fn(folder)
        self._put(f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest))
        self._put(f"{folder}/{_PUBLISHED_MARKER}", "")
        return folder

    def _put(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
