"""Queries that chunk, embed and index the document table, and refresh it incrementally."""

from pyspark.sql import DataFrame, SparkSession

from askfolio.models.offline import HashingEmbedder
from askfolio.operators import chunking, inference, long_documents
from askfolio.operators.feedback import IS_MESSAGE
from askfolio.operators.rows import deduplicate_by_key
from askfolio.plans import indexing
from askfolio.settings import Chunking
from askfolio.sources.datasets import read_dataset
from askfolio.sources.documents import DocumentStore
from askfolio.sources.tables import create_scratch_table
from askfolio.sources.vector_index import VectorIndex
from askfolio.workspace import new_scratch_path

# The hosted model that produced the embeddings in ``index_passages`` and ``question_vectors``.
PASSAGE_MODEL = "vec-lite"
PASSAGE_DIMENSION = 64

PROFILED_CHUNKINGS = (Chunking(900, 300), Chunking(900, 0), Chunking(500, 10))


def build_document_index(spark: SparkSession, data_dir: str) -> VectorIndex:
    """Build a new index of all documents with the default chunking and the offline embedder."""
    documents = read_dataset(spark, data_dir, "policy_documents")
    return indexing.build_index(
        documents, new_scratch_path(spark, "index"), HashingEmbedder()
    )


def build_passage_index(spark: SparkSession, data_dir: str) -> VectorIndex:
    """Save the precomputed passage embeddings as a new index and reopen it."""
    index_path = new_scratch_path(spark, "index")
    passages = read_dataset(spark, data_dir, "index_passages")
    VectorIndex.save(
        passages, index_path, PASSAGE_MODEL, PASSAGE_DIMENSION, keys=["passage_id"]
    )
    return VectorIndex.open(spark, index_path, PASSAGE_MODEL, PASSAGE_DIMENSION)


def build_document_store(spark: SparkSession, data_dir: str) -> DocumentStore:
    """Create a new document store and load all documents into it."""
    store = DocumentStore(spark, new_scratch_path(spark, "documents"))
    store.load(read_dataset(spark, data_dir, "policy_documents"))
    return store


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into overlapping chunks at paragraph, line or word boundaries."""
    documents = read_dataset(spark, data_dir, "policy_documents")
    return chunking.chunk_documents(documents.select("path", "pdf_text"))


def chunk_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into overlapping chunks, distributing very long texts across tasks."""
    documents = read_dataset(spark, data_dir, "policy_documents")
    return long_documents.chunk_long_documents(documents.select("path", "pdf_text"))


def chunk_settings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the index size and embedding volume of each chunk setting, per collection."""
    documents = read_dataset(spark, data_dir, "policy_documents")
    return chunking.profile_chunkings(documents, PROFILED_CHUNKINGS)


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the embedding of every chat message."""
    messages = read_dataset(spark, data_dir, "chat_events").filter(IS_MESSAGE)
    deduplicated = deduplicate_by_key(
        messages.select("event_id", "user_message"), "event_id"
    )
    return inference.embed_text(deduplicated, "user_message", HashingEmbedder()).drop(
        "user_message"
    )


def embed_distinct_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each distinct chunk text once, so that duplicates need no extra model calls."""
    documents = read_dataset(spark, data_dir, "policy_documents")
    store = create_scratch_table(spark, "embeddings")
    indexing.update_embedding_store(documents, store, HashingEmbedder())
    return store.read()


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an index of all documents, then read back its passages."""
    columns = ["path", "chunk_no", "chunk_text", "embedding"]
    passages = build_document_index(spark, data_dir).passages()
    return passages.select(*columns, "collection", "modification_time", "title")


def load_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reopen a precomputed index, and report which of its vectors are searchable."""
    validated = build_passage_index(spark, data_dir).checked()
    return validated.select("passage_id", "path", "chunk_no", "status", "squared_norm")


def merge_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the document table and return the result."""
    store = build_document_store(spark, data_dir)
    store.merge(read_dataset(spark, data_dir, "policy_changes"))
    return store.current()


def refresh_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the index incrementally, re-chunking and re-embedding only changed documents."""
    index = build_document_index(spark, data_dir)
    store = build_document_store(spark, data_dir)
    changes = read_dataset(spark, data_dir, "policy_changes")
    indexing.refresh_index(index, store, changes, HashingEmbedder())
    return index.passages().selectExpr(
        "path",
        "chunk_no",
        "chunk_text",
        "embedding",
        "change_id IS NOT NULL AS refreshed",
    )
