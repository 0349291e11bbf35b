"""End-to-end pipeline tests. The seeded duplicates, insults and email addresses are synthetic."""

import pytest

import corpus_pipeline
from askfolio.llm.pii import Pseudonymizer
from askfolio.llm.queries import DEMO_PSEUDONYM_KEY
from askfolio.workspace import materialize
from tests.compare import collect_rows
from tests.llm.documents import documents, replace_random_words, make_prose, unpacked
from tests.plain import group_rows, table

SEEDED_ROWS = [
    (1, make_prose(1, 300) + " you stup1d cl0wn"),
    (2, make_prose(1, 300)),
    (3, make_prose(1, 300).replace(" ", "\t")),
    (4, replace_random_words(make_prose(1, 300), 0, 3)),
    (5, replace_random_words(make_prose(1, 300), 0, 30)),
    (6, make_prose(2, 3000) + " Write to jo@example.com"),
]


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        yield docs


def test_each_stage_output_feeds_the_next_stage(spark, sample_dir, ids_of):
    *stage_dfs, packed_df = run_stages(spark, documents(spark, SEEDED_ROWS), sample_dir)
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert ids_by_stage == [[2, 3, 4, 5, 6], [2, 4, 5, 6], [2, 5, 6], [2, 5, 6]]

    pseudonymizer = Pseudonymizer(DEMO_PSEUDONYM_KEY.encode())
    pieces_by_doc = group_rows(collect_rows(packed_df.orderBy("start")), "doc_id")
    actual = {
        doc_id: unpacked(b"".join(piece["ids"] for piece in pieces))
        for doc_id, pieces in pieces_by_doc.items()
    }
    texts = {
        doc_id: pseudonymizer.rewrite(text)[0]
        for doc_id, text in SEEDED_ROWS
        if doc_id in ids_by_stage[-1]
    }
    assert "jo@example.com" not in texts[6]
    assert actual == {doc_id: [*ids_of(text), 1] for doc_id, text in texts.items()}


def test_handles_edge_case_rows(spark, docs, rows, sample_dir):
    *stage_dfs, packed_df = run_stages(spark, docs, sample_dir)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    counts = [df.count() for df in (*stage_dfs, packed_df.filter("start = 0"))]
    # Seven rows are exact duplicates and two more are near duplicates.
    assert counts == ([22, 15, 13, 13, 13] if rows else [0] * 5)


def test_full_run_deduplicates_and_retains_clean_texts(spark, sample_dir):
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_dir).select("doc_id").collect()
    }
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    retained_texts = {texts[doc_id] for doc_id in retained_ids}
    assert len(retained_texts) == len(retained_ids)
    rows_by_label = group_rows(table(sample_dir, "labels"), "toxic")
    clean_retained, toxic_retained = (
        [texts[row["doc_id"]] in retained_texts for row in rows_by_label[label]]
        for label in (0, 1)
    )
    assert sum(clean_retained) / len(clean_retained) == pytest.approx(1, abs=0.04)
    assert sum(toxic_retained) / len(toxic_retained) < 0.4


def test_cli_requires_pseudonymization_key(spark, monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", "corpus", "packed"])
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert "pseudonym.secret" in capsys.readouterr().err
