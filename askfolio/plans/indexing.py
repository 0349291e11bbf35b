"""Building and refreshing the vector index of a document table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, lit, sha2

from askfolio.models.base import Embedder
from askfolio.operators.chunking import (
    chunk_documents,
    get_distinct_chunks,
    to_documents,
)
from askfolio.operators.inference import embed_text, iter_quota_slices
from askfolio.operators.long_documents import (
    chunk_long_documents,
    get_configured_section_chars,
)
from askfolio.partitioning import salted_join
from askfolio.settings import Chunking
from askfolio.sources.documents import IS_CHANGE, DocumentStore
from askfolio.sources.lookups import prefilter_stored_keys, prefilter_stored_rows
from askfolio.sources.tables import Log, Table
from askfolio.sources.vector_index import IndexMismatchError, VectorIndex
from askfolio.workspace import materialize


def build_chunk_embeddings(
    documents: DataFrame,
    embedder: Embedder,
    chunking: Chunking = Chunking(),
    text_column: str = "pdf_text",
    cache: Log | None = None,
) -> DataFrame:
    """Return one index row per chunk, with its embedding and its document's metadata.

    Given a ``cache`` of this embedder's vectors, an expensive model embeds only the distinct
    uncached texts. They are cached batch by batch, so a failed build loses at most one batch.
    Texts longer than ``spark.askfolio.chunking.sectionChars``, if set, are split across tasks.
    """
    if section_chars := get_configured_section_chars(documents.sparkSession):
        chunks = chunk_long_documents(
            to_documents(documents), text_column, chunking, section_chars
        )
    else:
        chunks = chunk_documents(to_documents(documents), text_column, chunking)
    if cache is None or embedder.is_cheap:
        return embed_text(chunks, "chunk_text", embedder)

    chunks = materialize(
        chunks.withColumn("text_sha256", sha2("chunk_text", 256)), "chunks"
    )
    texts = chunks.select("text_sha256", "chunk_text").distinct()
    if cache.exists():
        cached_keys = prefilter_stored_keys(cache.read(), chunks, "text_sha256")
        texts = texts.join(cached_keys, "text_sha256", "left_anti")
    for batch in iter_quota_slices(texts, embedder):
        cache.append(embed_text(batch, "chunk_text", embedder).drop("chunk_text"))
    key_counts = chunks.groupBy("text_sha256").agg(count("*").alias("_uses"))
    vectors = prefilter_stored_rows(cache.read(), chunks, "text_sha256").dropDuplicates(
        ["text_sha256"]
    )
    vectors = materialize(vectors.join(key_counts, "text_sha256"), "vectors")
    return salted_join(chunks, vectors, "text_sha256", "_uses", "inner").drop(
        "text_sha256"
    )


def build_index(
    documents: DataFrame,
    folder: str,
    embedder: Embedder,
    chunking: Chunking = Chunking(),
    text_column: str = "pdf_text",
    cache: Log | None = None,
) -> VectorIndex:
    """Chunk and embed documents with a unique ``path``, replacing any index in the folder."""
    chunks = build_chunk_embeddings(documents, embedder, chunking, text_column, cache)
    return VectorIndex.save(chunks, folder, embedder.name, embedder.dimension, chunking)


def refresh_index(
    index: VectorIndex,
    store: DocumentStore,
    changes: DataFrame,
    embedder: Embedder,
    cache: Log | None = None,
) -> None:
    """Merge changes into a document store and into any index built from the same documents.

    Only documents whose latest change is not yet indexed are chunked and embedded, so the refresh
    is idempotent: repeating it embeds nothing, and rerunning it recovers from a partial failure.
    Only the store and index partitions that contain the changed paths are read and rewritten.
    Saved search cells are updated too, and are refitted where the data has outgrown them.
    """
    index.require(embedder.name, embedder.dimension)
    if index.chunking is None:
        raise IndexMismatchError(
            f"{index.folder} was embedded elsewhere, and its chunking is unknown"
        )
    store.merge(changes)
    changed_paths = changes.filter(IS_CHANGE).select("path")
    version_keys = ["path", "change_id"]
    collection = explode("collections").alias("collection")
    latest = store.table.lookup(changed_paths).filter("change_id IS NOT NULL")
    indexed = index.table.parts_of(latest.select(collection, "path")).select(
        *version_keys
    )
    stale = materialize(
        latest.join(indexed.dropna().distinct(), version_keys, "left_anti"), "stale"
    )
    if not stale.isEmpty():
        documents = stale.filter("NOT deleted").drop("deleted", "collections")
        chunks = build_chunk_embeddings(
            documents, embedder, index.chunking, cache=cache
        )
        index.replace_documents(stale.select(collection, *version_keys), chunks)
    index.refit_cells()


def update_embedding_store(
    documents: DataFrame,
    store: Table,
    embedder: Embedder,
    chunking: Chunking = Chunking(),
) -> None:
    """Store one vector per distinct chunk text, embedding only the texts not already stored.

    The ``uses`` and ``documents`` counts are recomputed. Unused vectors are retained with counts
    of 0, in case their text reappears.
    """
    model_info = {"model": embedder.name, "dimension": embedder.dimension}
    texts = get_distinct_chunks(documents, chunking=chunking)
    texts = texts.withColumn("text_sha256", sha2("chunk_text", 256))
    if not store.exists():
        texts = texts.withColumn("known", lit(None).cast("array<float>"))
    elif store.properties() == model_info:
        stored_vectors = store.read().selectExpr("text_sha256", "embedding AS known")
        texts = texts.join(stored_vectors, "text_sha256", "full").fillna(
            0, ["uses", "documents"]
        )
    else:
        raise IndexMismatchError(
            f"{store.path} holds vectors of {store.properties()}, not of {model_info}"
        )
    embedded = embed_text(
        texts, expr("IF(known IS NULL, chunk_text, NULL)"), embedder, "fresh"
    )
    columns = [
        "text_sha256",
        "coalesce(known, fresh) AS embedding",
        "uses",
        "documents",
    ]
    store.overwrite(embedded.selectExpr(*columns), model_info)
