"""Toxicity scoring tests. All insults and their obfuscated forms are synthetic."""

import random
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from askfolio.llm import deobfuscation, queries
from askfolio.llm.corpus import read_table
from askfolio.llm.cues import CueWeightTable
from askfolio.llm.deobfuscation import (
    DROP,
    N_GRAMS,
    NO_ARC,
    CharacterModel,
    Lattice,
    encode_texts,
)
from askfolio.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.compare import assert_same_frames, assert_same_rows, collect_rows
from tests.llm.documents import make_numbered_documents, make_prose
from tests.plain import table

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "m o r o n": "moron",
    "l.o.s.e.r": "loser",
    "Stuuuupiddd": "stupid",
    "p 4 t h 3 t 1 c": "pathetic",
    "cl0o0own": "clown",
    "ｔｒ@ｓｈ": "trash",
    "idi\u200bot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.train_standard_toxicity_model(spark, sample_dir)


def deobfuscate(model, *texts):
    return model.characters.value.restore_texts(texts)


def scores(spark, model, texts):
    scored_df = score_toxicity(make_numbered_documents(spark, texts), model).orderBy(
        "doc_id"
    )
    return [row.score for row in scored_df.collect()]


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    model = CharacterModel(rng.integers(0, 50, N_GRAMS))
    lengths = rng.integers(1, 7, 40)
    contexts = rng.integers(0, 32**3, 40)
    symbols, costs = (rng.integers(0, high, (lengths.sum(), 4)) for high in (3, 600))
    costs[:, 1:][rng.random((lengths.sum(), 3)) < 0.4] = NO_ARC

    def path_cost(rows, state, arcs):
        total = 0
        for row, arc in zip(rows, arcs):
            total += np.inf if costs[row, arc] == NO_ARC else costs[row, arc]
            if arc != DROP:
                ngram = state * 32 + symbols[row, arc]
                total = total + model.costs[ngram]
                state = ngram % 32**3
        return total

    best_arcs = model.best_arcs(symbols, costs, lengths, contexts)
    for rows, context in zip(
        np.split(np.arange(lengths.sum()), lengths.cumsum()), contexts
    ):
        min_cost = min(
            path_cost(rows, context, arcs)
            for arcs in product(range(4), repeat=len(rows))
        )
        assert path_cost(rows, context, best_arcs[rows]) == min_cost


@pytest.mark.parametrize(("disguise", "word"), OBFUSCATED_WORDS.items())
def test_restores_obfuscated_words(model, disguise, word):
    assert deobfuscate(model, f"The {disguise}, and") == [f"the {word}, and"]


def test_plain_text_and_numbers_are_unchanged(model):
    texts = ["the worthless idiot! call 555-0134 in 2024.", "", "規則 🙂", "x", "y"]
    assert deobfuscate(model, *texts) == texts


def test_fully_restores_texts_longer_than_one_section(model, monkeypatch):
    monkeypatch.setattr(deobfuscation, "SECTION", 1000)
    assert deobfuscate(model, "the 1d10t\n" * 500) == ["the idiot\n" * 500]


def reference_viterbi(model, text):
    """Return the minimum-cost decoding of the whole text, without any chunking."""
    encoded = encode_texts([text])
    ngram_costs = model.characters.value.costs
    arc_codes, edit_costs = Lattice(encoded).arcs(np.arange(len(encoded)))
    paths = {0: (0, "")}
    for row in zip(
        *(
            a.tolist()
            for a in (arc_codes, deobfuscation._symbols(arc_codes), edit_costs)
        )
    ):
        candidates = []
        for state, (cost, decoded) in sorted(paths.items()):
            for arc, (code, symbol, edit_cost) in enumerate(zip(*row)):
                ngram = state * 32 + symbol
                extended_path = (
                    ngram % 32**3,
                    cost + edit_cost + int(ngram_costs[ngram]),
                    decoded + chr(code),
                )
                if edit_cost != NO_ARC:
                    candidates.append(
                        (state, cost + edit_cost, decoded)
                        if arc == DROP
                        else extended_path
                    )
        candidates.sort(key=lambda candidate: candidate[1])
        paths = {state: path for state, *path in reversed(candidates)}
    return min(paths.values())[1].strip("\0")


@pytest.mark.parametrize("section", [deobfuscation.SECTION, 101, 14])
def test_long_obfuscated_passages_match_reference_viterbi(model, monkeypatch, section):
    rng, plain = random.Random(0), make_prose(0, 300)
    leet = plain.translate(str.maketrans("aeiost", "431057"))
    noise = "".join(
        rng.choices(["i ", "d.", "1", "0", "oo", "t", "ΟΔΟΣ", "e\u0301", "\n"], k=900)
    )
    texts = [leet, " ".join(plain), ".".join(leet), noise, "x" * 3000 + " 1d10t"]
    expected = model.features(texts)
    monkeypatch.setattr(deobfuscation, "SECTION", section)
    for text, features in zip(texts, expected):
        assert deobfuscate(model, text) == [reference_viterbi(model, text)]
        assert model.features([text])[0].tolist() == features.tolist()


def test_detects_insult_at_every_offset_in_obfuscated_passage(spark, model):
    texts = [f"{('7h3 ' * 51)[:offset]} 1d10t and" for offset in range(201)]
    assert all("idiot" in text for text in deobfuscate(model, *texts))
    assert min(scores(spark, model, texts)) > 0.5


@pytest.mark.parametrize("filler", ["the word and ", "abcdefghijklm"])
def test_large_text_is_featurized_in_bounded_memory(model, filler):
    text = filler * 1_000_000 + " 1d10t"
    tracemalloc.start()
    features = model.features([text])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert features[0, 1] == model.features(["idiot"])[0, 1] > 0
    assert peak_bytes < 200 << 20


def test_weight_table_retains_all_cues():
    cues = np.arange(5000, dtype=np.uint64) * 2
    table = CueWeightTable(cues, np.full(5000, 9), np.zeros(5000), prior=0.1)
    assert table.strengths(cues).all() and not table.strengths(cues + 1).any()


def test_detects_single_obfuscated_insult_anywhere_in_long_clean_text(spark, model):
    clean_text = make_prose(0, 3000)
    texts = [
        clean_text,
        *(f"{clean_text}you {obfuscated}, and" for obfuscated in OBFUSCATED_WORDS),
        f"1d10t {clean_text}",
    ]
    clean_score, *toxic_scores = scores(spark, model, texts)
    assert clean_score < 0.5 < min(toxic_scores)


def test_score_is_independent_of_adjacent_rows(spark, model):
    texts = ["i d", "i o t", None, "idiot", "", "s c u m"]
    batch_scores_df = (
        score_toxicity(make_numbered_documents(spark, texts * 8), model)
        .select("text", "score")
        .distinct()
    )
    assert_same_rows(
        collect_rows(batch_scores_df),
        [(text, *scores(spark, model, [text])) for text in texts],
    )


def test_held_out_documents_have_high_recall_and_few_false_positives(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.toxicity_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        row
        for row in table(data_dir, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    toxic_predictions, clean_predictions = (
        [
            rows_by_id[row["doc_id"]]["predicted"]
            for row in labels
            if row["toxic"] == label
        ]
        for label in (1, 0)
    )
    assert np.mean(toxic_predictions) > 0.9 and np.mean(clean_predictions) < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_frames(
        *(queries.toxicity_scores(spark, str(d)) for d in (tmp_path, sample_dir))
    )


def test_handles_edge_case_rows(docs, rows, model):
    scored_rows = score_toxicity(docs, model).collect()
    text_score_pairs = {(row.text or "", row.score) for row in scored_rows}
    assert len(scored_rows) == len(rows) and len(text_score_pairs) == len(
        {text or "" for _, text in rows}
    )
    assert all(0 <= score < 0.5 for _, score in text_score_pairs)
    assert_same_rows(collect_rows(drop_toxic(docs, model)), collect_rows(docs))


@pytest.mark.parametrize(
    "labels", [[], [(8, 1), (8, 0), (4, 0), (1, 0), (None, 1), (9, None)]]
)
def test_training_handles_edge_case_rows(spark, docs, labels):
    model = train_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert all(
        0 <= score <= bool(labels)
        for score in scores(spark, model, [None, make_prose(2, 60)])
    )
