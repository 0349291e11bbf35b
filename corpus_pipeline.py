"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the session, the output of the previous stage, and the folder of the corpus
tables. Every stage but the last preserves the input columns, whatever their names. Null texts are
treated as empty but stay null, ids may be null or duplicated, and an empty input produces an empty
output at every stage. Very long texts are classified, deduplicated and pseudonymized whole, and
then split into as many chunks as needed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from askfolio.llm import exact_dedup, near_dedup, pii, queries, toxicity
from askfolio.llm.corpus import read_table
from askfolio.session import build_session
from askfolio.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled corpus in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, queries.train_standard_toxicity_model(spark, sf_dir)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on 5-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms derived from the session's key. No rows are dropped."""
    return pii.pseudonymize_text(docs, queries.get_pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ids and its position in a packed sequence."""
    return queries.standard_packing(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    if not spark.conf.get(queries.PSEUDONYM_KEY_SETTING, None):
        parser.error(
            f"set {queries.PSEUDONYM_KEY_SETTING}, or anyone could undo the pseudonyms"
        )
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
