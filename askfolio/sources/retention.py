"""Version retention that keeps a table's storage proportional to its data under streaming updates.

Every merge leaves behind the old copies of the parts it rewrites. If
``spark.askfolio.table.keptVersions`` is set to N, an application deletes the copies it wrote once
none of the latest N versions references them. They are tracked only in memory, so data written by
another run is never deleted.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import SparkSession

from askfolio.sources.files import OwnedFolder

KEPT_VERSIONS_SETTING = "spark.askfolio.table.keptVersions"


class RetentionTracker:
    """Tracks the folders this application wrote for a table, and which ones recent versions use."""

    def __init__(self, retained_versions: int):
        # A job may still be reading the version that it has just replaced.
        if retained_versions < 2:
            raise ValueError(
                f"{KEPT_VERSIONS_SETTING} must be at least 2, not {retained_versions}"
            )
        self._kept_versions = retained_versions
        self._recent: list[set[str]] = []
        self._left_in: dict[OwnedFolder, set[str] | None] = {}

    def after_commit(
        self, written_folders: Iterable[OwnedFolder], referenced_paths: set[str]
    ) -> None:
        """Record the folders or subfolders that a new version references; delete expired ones."""
        self._left_in |= dict.fromkeys(written_folders)
        self._recent = [*self._recent, referenced_paths][-self._kept_versions :]
        retained_subfolders = defaultdict(set)
        for path in set().union(*self._recent):
            name, _, subfolder = path.partition("/")
            retained_subfolders[name].add(subfolder)

        for folder, current_subfolders in list(self._left_in.items()):
            if folder.name not in retained_subfolders:
                folder.remove()
                del self._left_in[folder]
            elif retained_subfolders[folder.name] != current_subfolders:
                folder.remove_subfolders_except(retained_subfolders[folder.name])
                self._left_in[folder] = retained_subfolders[folder.name]


_retentions: dict[tuple[str, str, str], RetentionTracker] = {}


def get_retention_tracker(
    spark: SparkSession, table_path: str
) -> RetentionTracker | None:
    """Return this application's tracker for a table, or None if all versions are retained."""
    if not (retained_versions := spark.conf.get(KEPT_VERSIONS_SETTING, None)):
        return None
    key = spark.sparkContext.applicationId, table_path, retained_versions
    return _retentions.setdefault(key, RetentionTracker(int(retained_versions)))
