"""The persisted table of parsed documents, updated from a change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, collect_set, flatten, max_by, struct

from askfolio.sources.keyed_tables import KeyedTable
from askfolio.sources.tables import BatchKey

DOCUMENT_COLUMNS = (
    "path",
    "modification_time",
    "length",
    "collection",
    "title",
    "pdf_text",
)
IS_CHANGE = "kind IN ('put', 'delete')"

_VERSION_COLUMNS = (*DOCUMENT_COLUMNS, "array(collection) AS collections")


def _get_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    payload = struct(*versions.drop(*keys, "collections").columns)
    latest = versions.groupBy(*keys).agg(
        max_by(payload, struct("modification_time", "change_id")).alias("winner"),
        array_distinct(flatten(collect_set("collections"))).alias("collections"),
    )
    return latest.select(*keys, "winner.*", "collections")


class DocumentStore:
    """Document table keyed by path that keeps the version with the latest ``modification_time``.

    Ties go to the highest ``change_id``, and changes take precedence over initially loaded rows.
    Deletes are stored as tombstones, so that an older, late-arriving put cannot restore the path.
    Each path also tracks all ``collections`` it has belonged to, since an index may hold it under
    any of them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, ["path"], _get_latest_versions)

    def load(self, documents: DataFrame) -> None:
        """Overwrite the store with ``documents``, which must be unique by ``path``."""
        self.table.overwrite(
            documents.selectExpr(
                *_VERSION_COLUMNS, "bigint(NULL) AS change_id", "false AS deleted"
            )
        )

    def merge(self, changes: DataFrame, batch: BatchKey | None = None) -> None:
        """Apply upserts and deletes. The merge is idempotent and order-independent."""
        versions = changes.filter(IS_CHANGE).selectExpr(
            *_VERSION_COLUMNS, "change_id", "kind = 'delete' AS deleted"
        )
        self.table.merge(versions, batch)

    def current(self) -> DataFrame:
        """Return the non-deleted documents. ``change_id`` is null for initially loaded rows."""
        return self.table.read().filter("NOT deleted").drop("deleted", "collections")
