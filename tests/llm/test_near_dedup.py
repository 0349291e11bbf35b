import random
import re
import string
from itertools import combinations, product

import numpy as np
import pytest

from askfolio.llm import hyperminhash, near_dedup, queries
from askfolio.llm.key_filter import KeyFilter
from askfolio.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from askfolio.llm.prefix_filter import group_by_rare_passages
from askfolio.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.documents import (
    documents,
    replace_random_words,
    id_order,
    make_numbered_documents,
    make_prose,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SMALL_TILES = NearDedupSettings(tile_bytes=20_000)


def reference_groups(rows, shingle_size=5):
    shingle_sets = []
    for _, text in rows:
        words = re.findall("[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for label in set(labels):
        members = [
            (rows[n][0], len(shingle_sets[n]))
            for n, row_label in enumerate(labels)
            if row_label == label
        ]
        members.sort(key=lambda member: id_order(member[0]))
        yield from (
            (*member, members[0][0], len(members), not n)
            for n, member in enumerate(members)
        )


def random_sketch_pairs(n_common, n_unique, n_pairs):
    """Sketch random set pairs with ``n_common`` shared elements and ``n_unique`` more per set."""
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_common + 2 * n_unique), np.uint64
    )
    return hyperminhash.sketch(hashes[:, n_unique:]), hyperminhash.sketch(
        hashes[:, : n_common + n_unique]
    )


def test_register_stores_leading_zero_count_and_mantissa():
    bucket_three = 3 << 56
    smaller = bucket_three | 0b1_1000000001 << 40
    greater = bucket_three | 1 << 52
    [registers] = hyperminhash.sketch([np.array([greater, smaller], np.uint64)])
    assert np.flatnonzero(registers) == [3]
    assert divmod(registers[3], 1024) == (2 + 1, 0b1000000001)


@pytest.mark.parametrize(("n_common", "n_own"), [(0, 3000), (1000, 500), (4000, 500)])
def test_jaccard_estimate_is_unbiased_after_collision_correction(n_common, n_own):
    size = n_common + n_own
    estimates = [
        hyperminhash.estimate_jaccard(left, size, right[None], np.array([size]))[0]
        for left, right in zip(*random_sketch_pairs(n_common, n_own, 1500))
    ]
    error = np.mean(estimates) - n_common / (size + n_own)
    assert abs(error) < 4 * np.std(estimates) / len(estimates) ** 0.5


@pytest.mark.parametrize("n_own", [1, 4, 30, 200])
def test_lsh_bands_match_threshold_pairs_but_not_unrelated_pairs(n_own):
    band_rows = NearDedupSettings().band_rows
    left, right = (
        hyperminhash.band_keys(s, band_rows)
        for s in random_sketch_pairs(8 * n_own, n_own, 2000)
    )
    assert (left == right).any(axis=1).all()
    assert not (left == np.roll(right, 1, axis=0)).any()


def test_query_matches_reference_sql(spark, sample_dir):
    groups = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(groups, NEAR_DUPLICATE_GROUPS, sample_dir)


def test_handles_edge_case_rows(docs, rows):
    expected = list(reference_groups(rows))
    assert_same_rows(collect_rows(find_near_duplicates(docs)), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(deduped_df.collect()) <= set(
        docs.collect()
    )
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id")),
        [row[:1] for row in expected if row[-1]],
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    def make_text(prefix, start, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(start, start + n_shingles + 4))

    at_threshold = [make_text("a", 0, 100), make_text("a", 0, 80)]
    below_threshold = [make_text("b", 0, 1000), make_text("b", 0, 799)]
    chain = [make_text("c", 10 * (7 * step % 30), 100) for step in range(30)]
    result_df = find_near_duplicates(
        make_numbered_documents(spark, [*at_threshold, *below_threshold, *chain])
    ).orderBy("doc_id")
    assert [row.component_id for row in result_df.collect()] == [0, 0, 2, 3, *[4] * 30]


def test_bucket_spanning_many_tiles_preserves_all_edges(spark, without_broadcasts):
    variants = [
        replace_random_words(make_prose(0, 150), seed, 1 + seed % 6)
        for seed in range(100)
    ]
    near_duplicates = [
        replace_random_words(text, 1000 + seed, 2)
        for seed, text in enumerate(variants[:40])
    ]
    rows = list(enumerate([*variants, *near_duplicates, *[variants[0]] * 30]))
    expected = list(reference_groups(rows))
    assert len({row[3] for row in expected}) >= 3
    assert_same_rows(
        collect_rows(find_near_duplicates(documents(spark, rows), SMALL_TILES)),
        expected,
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts in each tile, as one list per comparison pass."""
    original_links = near_dedup._links
    sizes_by_pass = []

    def record_tile_sizes(tiles, *args):
        sizes_by_pass.append(
            [size for *_, size in tiles.groupBy("leader", "tile").count().collect()]
        )
        return original_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_links", record_tile_sizes)
    return sizes_by_pass


def make_templated_text(prefix, n_unique):
    """Build a text with 160 shared template shingles and ``n_unique`` specific to ``prefix``."""
    return " ".join(
        [*(f"t{n}" for n in range(164)), *(f"{prefix}x{n}" for n in range(n_unique))]
    )


def test_large_buckets_just_below_threshold_scale_linearly(spark, tile_sizes):
    pages = [make_templated_text(prefix, 21) for prefix in range(200)]
    near_duplicates = [
        f"{make_templated_text(prefix, 21)} {prefix}y{n}"
        for prefix in "ab"
        for n in range(150)
    ]
    result_df = find_near_duplicates(
        make_numbered_documents(spark, near_duplicates + pages), SMALL_TILES
    )
    assert result_df.filter("kept").count() == 2 + 200
    assert len(tile_sizes) == 1


def test_finds_threshold_pair_among_documents_just_below_threshold(spark):
    sizes = [*[23] * 100, 22, *[23] * 100, 18]
    rows = list(
        enumerate(
            make_templated_text(prefix, n_unique)
            for prefix, n_unique in enumerate(sizes)
        )
    )
    expected = list(reference_groups(rows))
    assert sorted(row[0] for row in expected if row[3] > 1) == [100, 201]
    assert_same_rows(
        collect_rows(find_near_duplicates(documents(spark, rows), SMALL_TILES)),
        expected,
    )


def test_near_duplicates_and_shared_boilerplate_scale_linearly(spark, tile_sizes):
    near_duplicates = [
        replace_random_words(make_prose(0, 200), seed, 1) for seed in range(300)
    ]
    related = [
        replace_random_words(make_prose(0, 140) + make_prose(1, 60), 300 + seed, 1)
        for seed in range(300)
    ]
    templated = [make_prose(2, 160) + make_prose(3 + seed, 60) for seed in range(300)]
    result_df = find_near_duplicates(
        make_numbered_documents(spark, near_duplicates + related + templated),
        SMALL_TILES,
    )
    assert result_df.filter("kept").count() == 1 + 1 + 300
    [single_pass_sizes] = tile_sizes
    assert max(single_pass_sizes) < 30


def test_templated_pages_scale_subquadratically(spark, tile_sizes, record_property):
    seed_pairs = random.Random(0).sample(list(product(range(40), repeat=2)), 800)
    texts = [
        f"{make_prose(f'a{a}', 25)} {make_prose(0, 150)} {make_prose(f'b{b}', 25)}"
        for a, b in seed_pairs
    ]
    texts[1], tile_row_counts = replace_random_words(texts[0], 0, 2), []
    for count in (400, 800):
        tile_sizes.clear()
        result_df = find_near_duplicates(
            make_numbered_documents(spark, texts[:count]), SMALL_TILES
        )
        assert_same_rows(
            collect_rows(result_df), reference_groups(list(enumerate(texts[:count])))
        )
        tile_row_counts.append(sum(map(sum, tile_sizes)))
    record_property("rows in tiles", tile_row_counts)
    assert tile_row_counts[1] <= 3 * tile_row_counts[0]


def test_prefix_filter_has_no_false_negatives(spark):
    rng = random.Random(0)
    word_sets = [set(rng.sample(range(14), rng.randint(5, 12))) for _ in range(120)]
    rows = [
        (0, node, node // 2, " ".join(map(str, words)))
        for node, words in enumerate(word_sets)
    ]
    members_df = spark.createDataFrame(
        rows, "leader long, node long, component long, text string"
    )
    passages = [set() for _ in word_sets]
    for row in group_by_rare_passages(members_df, 1, (4, 5)).collect():
        passages[row.node].add(row.passage)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(word_sets), 2)
        if a // 2 != b // 2 and 5 * len(left & right) >= 4 * len(left | right)
    ]
    assert len(similar_pairs) > 50 and all(
        passages[a] & passages[b] for a, b in similar_pairs
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    key_filter = KeyFilter(df.filter("id < 2000"), "id")
    positives = key_filter.maybe_in(df).collect()
    negatives = key_filter.surely_not_in(df).collect()
    assert sorted(positives + negatives) == df.collect()
    assert min(negatives).id >= 2000 and len(positives) < 2400
