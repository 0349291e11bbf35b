"""Queries that run each corpus operator on the standard tables with production settings.

Every query takes a SparkSession and the data directory. Large outputs, such as token ids, are
reported as digests so that results can be compared across runs.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from askfolio.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    packing,
    pii,
    token_files,
    toxicity,
)
from askfolio.llm.corpus import read_table
from askfolio.llm.examples import assign_fold
from askfolio.llm.html_extraction import extract_main_text
from askfolio.llm.quality_classifier import score_quality, train_quality_model
from askfolio.llm.quality_rules import BASE_RULES, apply_quality_rules
from askfolio.llm.tokenizing import Vocabulary
from askfolio.llm.url_filter import filter_urls
from askfolio.llm.url_rules import ALLOW, BLOCK, UrlRule
from askfolio.workspace import new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_END_ID = 1
QUALITY_THRESHOLD = 0.7

# Spark redacts the value of any config key that contains "secret".
PSEUDONYM_KEY_SETTING = "spark.askfolio.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "public demonstration key"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def load_standard_vocabulary(
    spark: SparkSession, folder: str | None = None
) -> Vocabulary:
    """Load the corpus tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. If unset, warn and use the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or DEMO_PSEUDONYM_KEY).encode()


def train_standard_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the standard tables, holding out fold 0 of 5."""
    labels = read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), labels
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it fails a base rule or passes all rules."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (4-word shingles, Jaccard similarity >= 0.8)."""
    settings = near_dedup.NearDedupSettings(shingle_words=4, threshold=0.8)
    groups = near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"), settings
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept"), "group_size"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the replacement spans."""
    pseudonymized = pii.pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    n_replaced = size("pii_spans").cast("long").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", n_replaced, "pii_spans")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        docs, load_standard_vocabulary(spark), output_dir, FILE_END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_documents(
        docs, load_standard_vocabulary(spark), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    model = train_standard_toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 2,048-token sequences."""
    return standard_packing(read_table(spark, data_dir, "documents")).drop("ids")


def standard_packing(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their checksum."""
    pieces = packing.pack_documents(
        docs, load_standard_vocabulary(docs.sparkSession), PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, holding out fold 2 of 4 from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(4).eqNullSafe(2)
    network = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, network).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, after normalizing whitespace, and the one to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on its URL or one of its aliases."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing the host's template and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
