"""Streaming jobs that keep the document table, the index and search results up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from askfolio.functions.vectors import is_valid_vector
from askfolio.models.base import Embedder
from askfolio.operators.blocks import rank_hits
from askfolio.operators.chunking import to_documents
from askfolio.operators.distances import VECTOR_COLUMN, MatchSpec
from askfolio.operators.extraction import extract_text
from askfolio.operators.search import nearest
from askfolio.plans.indexing import build_index, build_chunk_embeddings
from askfolio.settings import Chunking
from askfolio.sources.documents import DocumentStore
from askfolio.sources.folders import is_hidden
from askfolio.sources.keyed_tables import KeyedTable
from askfolio.sources.pdf import PdfParser, parse_text_export
from askfolio.sources.tables import BatchKey, Log
from askfolio.sources.vector_index import VectorIndex
from askfolio.streaming.batches import Schedule, for_each_batch
from askfolio.workspace import materialize


def extract_arriving_files(
    files: DataFrame,
    schedule: Schedule,
    folder: str,
    parser: PdfParser = parse_text_export,
) -> StreamingQuery:
    """Append each incoming file's text to the Parquet table in ``folder``, exactly once."""
    documents = extract_text(files, parser).drop("content")
    return schedule.writer(documents).start(folder, format="parquet")


def merge_arriving_changes(
    changes: DataFrame, schedule: Schedule, store: DocumentStore
) -> StreamingQuery:
    """Apply a change feed of upserts and deletes, tolerating late and duplicate changes."""
    return for_each_batch(changes, schedule, store.merge)


def index_arriving_files(
    files: DataFrame,
    schedule: Schedule,
    folder: str,
    unreadable: Log,
    embedder: Embedder,
    chunking: Chunking = Chunking(),
    parser: PdfParser = parse_text_export,
) -> StreamingQuery:
    """Add incoming PDFs to the index in ``folder`` and log parse failures to ``unreadable``.

    If the index does not exist, it is created with ``chunking``. An existing index keeps its own
    settings. Saved search cells are updated with each batch. Groups that have outgrown their cells
    are refitted at startup, never during a batch.
    """
    spark = files.sparkSession
    if VectorIndex.exists(spark, folder):
        VectorIndex(spark, folder).refit_cells()

    def process_batch(batch_df: DataFrame, batch: BatchKey) -> None:
        if unreadable.holds(batch):
            return
        parsed_df = materialize(
            extract_text(batch_df, parser).drop("content"), "parsed"
        )
        documents = parsed_df.drop("reason", "parse_error")
        if not VectorIndex.exists(spark, folder):
            build_index(documents.limit(0), folder, embedder, chunking)
        index = VectorIndex.open(spark, folder, embedder.name, embedder.dimension)
        chunks = build_chunk_embeddings(documents, embedder, index.chunking or chunking)
        document_keys = to_documents(documents).select("collection", "path")
        index.replace_documents(document_keys, chunks, batch)
        unreadable.append(
            parsed_df.select("path", "reason", "parse_error").dropna(), batch
        )

    path = col("path")
    return for_each_batch(
        files.filter(path.endswith(".pdf") & ~is_hidden(path)), schedule, process_batch
    )


class IncrementalSearch:
    """Stored nearest-neighbour results for a static table of questions, updated as the index grows."""

    def __init__(
        self, spark: SparkSession, folder: str, match: MatchSpec, dimension: int
    ):
        self.match = match
        self.dimension = dimension
        self.table = KeyedTable(spark, folder, match.question_columns, self._best)

    def follow(
        self, passages: DataFrame, schedule: Schedule, questions: DataFrame
    ) -> StreamingQuery:
        """Search only the new passages in each batch, and merge the hits into the stored results."""
        has_valid_vector = is_valid_vector(col(VECTOR_COLUMN), self.dimension)

        def process_batch(batch_df: DataFrame, batch: BatchKey) -> None:
            if not self.table.holds(batch):
                self.table.merge(
                    nearest(questions.filter(has_valid_vector), batch_df, self.match),
                    batch,
                )

        valid_passages = passages.filter(has_valid_vector).select(
            *self.match.passage_keys, VECTOR_COLUMN
        )
        return for_each_batch(valid_passages, schedule, process_batch)

    def read(self) -> DataFrame:
        return self.table.read()

    def _best(self, hits: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rank_hits(hits, self.match)
