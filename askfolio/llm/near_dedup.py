"""Near-duplicate detection with HyperMinHash, verified on the full shingle sets.

1. Sketch every text, and deduplicate texts with the same words into a single *node*.
2. Bucket nodes by LSH band. Buckets with the same smallest node (the *leader*) are merged into a
   *candidate group*, so a text is shuffled once per group rather than once per band.
3. Partition each group into *tiles* of bounded size. Within a tile, pairs that share a band are
   filtered by estimated similarity and then verified. Each task emits only a spanning forest.
4. For multi-tile groups, split the large ones with a prefix filter, then compare the pairs that
   are still in different components in additional tiles. No candidate pair is missed, and neither
   large clusters of near-duplicates nor templated pages require quadratic work.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from askfolio.llm import hyperminhash
from askfolio.llm.batches import (
    PORTION_BYTES,
    batch_portions,
    prepare_workers,
    ragged_range,
    release_memory,
)
from askfolio.llm.components import (
    connected_components,
    merge_components,
    with_component,
)
from askfolio.llm.corpus import (
    mark_duplicates,
    filter_kept_documents,
    row_key,
    repartition_small_input,
    text_or_empty,
)
from askfolio.llm.key_filter import KeyFilter
from askfolio.llm.prefix_filter import group_by_rare_passages, explode_shingles
from askfolio.llm.shingles import Shingles
from askfolio.llm.skew import SkewSafeLookup, with_group_aggregates
from askfolio.operators.rows import get_top_n_rows
from askfolio.partitioning import salted_join
from askfolio.workspace import materialize

# Minimum weight of a text in bytes, so that the tile size also bounds the pairs per tile.
_MIN_WEIGHT = 2048
# A pair is verified unless its estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5.5
# Split a group with more blocks than this, provided at most this fraction of its pairs remains.
_MAX_DIRECT_BLOCKS = 4
_MAX_REMAINING_PAIR_RATIO = 0.75
_DIGEST_BYTES = 16
_SKETCH_SCHEMA = """
    doc_id long, row_key binary, digest binary, weight long, n_shingles long, sketch binary"""


@dataclass(frozen=True)
class NearDedupSettings:
    """Configuration for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity of two documents' shingle sets to link them.
        miss_rate: Allowed LSH false negative rate for a pair exactly at the threshold.
        tile_bytes: Approximate bytes of text a task compares at once. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    tile_bytes: int = 2 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or self.tile_bytes < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def band_rows(self) -> int:
        return hyperminhash.rows_per_band(self.threshold, self.miss_rate)

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, which avoids rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster near-duplicate documents and flag the row to keep in each cluster.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``group_size``
    and ``kept``.

    Documents are linked if the similarity of their shingle sets (see :mod:`askfolio.llm.shingles`)
    meets the threshold; ``component_id`` is the smallest ``doc_id`` in the connected component.
    Exactly one row per component is kept, even with duplicate rows or ids, and null ids sort last.
    Null or blank texts are never linked, not even to each other. Texts are never truncated, other
    columns are ignored, and empty input produces an empty result.
    """
    return _flag_near_duplicates(docs, settings).select(
        "doc_id",
        "n_shingles",
        col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    return filter_kept_documents(docs, _flag_near_duplicates(docs, settings))


def _flag_near_duplicates(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    prepare_workers(docs.sparkSession)
    texts = repartition_small_input(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        text_or_empty().alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, settings), "sketches")
    nodes = get_top_n_rows(sketches.filter("n_shingles > 0"), ["digest"], ["row_no"], 1)
    nodes = materialize(nodes.withColumnRenamed("row_no", "node"), "nodes")

    groups = materialize(_build_candidate_groups(nodes, settings), "circles")
    candidate_keys = nodes.select("node", "row_key", "n_shingles").join(
        groups, "node", "left_semi"
    )
    candidate_keys = materialize(candidate_keys, "wanted")
    prefiltered = KeyFilter(candidate_keys, "row_key").maybe_in(
        texts.select("row_key", "text")
    )
    candidate_texts = prefiltered.dropDuplicates(["row_key"]).join(
        candidate_keys, "row_key"
    )
    candidates = materialize(candidate_texts.drop("row_key"), "candidates")
    components = _find_components(groups, candidates, settings)

    digest_components = nodes.join(components.rows, "node").select(
        "digest", "component"
    )
    labeled = SkewSafeLookup(digest_components, "digest", "linked").join(
        sketches.drop("sketch"), "row_no", "left"
    )
    dedup_key = struct(
        "component",
        when(isnull("component"), col("digest")).alias("same_words"),
        when(col("n_shingles") == 0, col("row_no")).alias("alone"),
    )
    return mark_duplicates(labeled.withColumn("group", dedup_key), "group")


def _compute_sketches(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_portions(batches, "text"):
            shingles = Shingles(chunk["text"], settings.shingle_words)
            shingle_sets, sequences = shingles.hashed_sets(), shingles.word_sequences()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "row_key": chunk["row_key"],
                    "digest": [
                        hashlib.sha256(s).digest()[:_DIGEST_BYTES] for s in sequences
                    ],
                    "weight": [
                        max(len(sequence), _MIN_WEIGHT) for sequence in sequences
                    ],
                    "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
                    "sketch": [
                        registers.tobytes()
                        for registers in hyperminhash.sketch(shingle_sets)
                    ],
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA).withColumn(
        "row_no", monotonically_increasing_id()
    )


def _build_candidate_groups(nodes: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return ``leader``, ``node`` and ``weight`` rows. Nodes that share a band share a leader."""

    @arrow_udf("array<long>")
    def band_keys(sketches: pa.Array) -> pa.Array:
        registers = np.frombuffer(
            b"".join(sketches.to_pylist()), hyperminhash.REGISTER_DTYPE
        )
        keys = hyperminhash.band_keys(
            registers.reshape(len(sketches), -1), settings.band_rows
        )
        offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    bands = nodes.select("node", "weight", explode(band_keys("sketch")).alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter("size > 1"), "buckets")
    members = salted_join(bands, shared_buckets, "bucket", "size", "inner")
    return members.select("leader", "node", "weight").distinct()


def _find_components(
    groups: DataFrame, candidates: DataFrame, settings: NearDedupSettings
) -> SkewSafeLookup:
    n_tiles = _block_count(F.sum("weight"), count("*"), settings).alias("n_tiles")
    multi_tile_lookup = SkewSafeLookup(
        groups.groupBy("leader").agg(n_tiles).filter("n_tiles > 1"), "leader", "crowd"
    )

    # Replicate the leader to every tile of its group to connect its near-duplicates across tiles.
    sized_groups = multi_tile_lookup.join(groups, "node", "left").fillna({"n_tiles": 1})
    leader_tiles = when(
        col("node") == col("leader"), F.sequence(lit(0), col("n_tiles") - 1)
    )
    tile = explode(leader_tiles.otherwise(array(_assign_block("n_tiles"))))
    tiles = sized_groups.select(
        "leader", tile.alias("tile"), "node", col("node").alias("component")
    )
    components = connected_components(_links(tiles, candidates, settings))
    if multi_tile_lookup.is_empty:
        return components

    large_groups = with_component(
        multi_tile_lookup.join(groups, "node").drop("n_tiles"), components, "leader"
    )
    members = candidates.join(
        large_groups.select("node", "component").distinct(), "node"
    )
    candidate_components = SkewSafeLookup(
        _filter_candidate_components(members, settings), "component", "undecided"
    )
    if candidate_components.is_empty:
        return components
    large_groups = materialize(
        _filter_by_jaccard_bound(
            candidate_components.join(large_groups, "node"), settings
        ),
        "crowds",
    )
    if large_groups.isEmpty():
        return components
    large_groups = reduce(
        DataFrame.unionByName, _split_large_groups(large_groups, candidates, settings)
    )
    tiles = _build_cross_tiles(large_groups, settings)
    return merge_components(components, _links(tiles, candidates, settings))


def _block_count(
    weight: Column, n_nodes: Column, settings: NearDedupSettings
) -> Column:
    return least(ceil(weight / settings.tile_bytes), n_nodes)


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("leader", "node"), col(n_blocks_col))


def _filter_candidate_components(
    members: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Keep components that share enough shingles with all others combined to allow a link.

    This prunes groups that have only some boilerplate in common, without pairwise comparison.
    Each row has the component's ``shared`` shingle count and the size of its ``smallest`` set.
    """
    component_shingles = explode_shingles(
        members.select("component", "text"), settings.shingle_words
    ).distinct()
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("component").alias("one"), count("*").alias("n")
    )
    unshared_shingles = shingle_counts.filter("n = 1").selectExpr(
        "one AS component", "-1 AS shared"
    )
    numerator, denominator = settings.ratio
    return (
        component_shingles.selectExpr("component", "1 AS shared")
        .union(unshared_shingles)
        .unionByName(
            members.select("component", "n_shingles"), allowMissingColumns=True
        )
        .groupBy("component")
        .agg(F.sum("shared").alias("shared"), F.min("n_shingles").alias("smallest"))
        .filter(col("shared") * denominator >= col("smallest") * numerator)
    )


def _filter_by_jaccard_bound(
    groups: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Keep group members whose upper bound on Jaccard similarity meets the threshold.

    The other node in a pair adds at least ``smallest - shared`` unshared shingles to the union.
    This prunes pages that are mostly the same template but differ too much to be near-duplicates.
    """
    min_unshared = greatest(col("smallest") - col("shared"), lit(0))
    min_union_size = col("smallest") + col("least_own")
    numerator, denominator = settings.ratio
    return (
        with_group_aggregates(groups, "leader", "node", least_own=(F.min, min_unshared))
        .filter(col("shared") * denominator >= min_union_size * numerator)
        .select("leader", "node", "weight", "component")
    )


def _plan_tile_layouts(
    members: DataFrame, settings: NearDedupSettings, *extra_keys: str
) -> DataFrame:
    """Compute each group's largest (``main``) component, block counts and estimated pair count."""
    component_sizes = members.groupBy("leader", *extra_keys, "component").agg(
        F.sum("weight").alias("weight"), count("*").alias("size")
    )
    main = F.max(struct("weight", "size", "component"))
    rest_weight = F.sum("weight") - main["weight"]
    rest_size = F.sum("size") - main["size"]
    return component_sizes.groupBy("leader", *extra_keys).agg(
        main["component"].alias("main"),
        _block_count(main["weight"], main["size"], settings).alias("main_blocks"),
        _block_count(rest_weight, rest_size, settings).alias("rest_blocks"),
        (rest_size.cast("double") * F.sum("size")).alias("pairs"),
    )


def _split_large_groups(
    groups: DataFrame, candidates: DataFrame, settings: NearDedupSettings
) -> Iterator[DataFrame]:
    """Split large groups without losing links, for as long as that reduces the pair count enough.

    Candidate groups overlap, so the first iteration filters them together as one ``pool``. After
    that each subgroup is its own pool, which changes which passages count as rare.
    """
    columns = groups.columns
    groups = groups.withColumn("pool", lit(0).cast("long"))
    while True:
        pools = _plan_tile_layouts(groups, settings, "pool").groupBy("pool")
        pools = pools.agg(
            F.sum("pairs").alias("before"), F.max("rest_blocks").alias("blocks")
        )
        large_pools = SkewSafeLookup(
            pools.filter(col("blocks") > _MAX_DIRECT_BLOCKS), "pool", "large-pools"
        )
        if large_pools.is_empty:
            yield groups.select(*columns)
            return
        members = (
            large_pools.join(groups, "node")
            .withColumn("leader", col("pool"))
            .distinct()
        )
        texts = members.join(candidates, "node")
        passages = group_by_rare_passages(texts, settings.shingle_words, settings.ratio)
        subgroups = members.join(passages, ["leader", "node"]).withColumn(
            "leader", col("passage")
        )
        subgroups = materialize(subgroups, "crowds")

        pair_counts = (
            _plan_tile_layouts(subgroups, settings, "pool", "before")
            .groupBy("pool", "before")
            .sum("pairs")
        )
        stalled_pools = pair_counts.filter(
            col("sum(pairs)") > _MAX_REMAINING_PAIR_RATIO * col("before")
        )
        stalled_pools = SkewSafeLookup(
            stalled_pools.selectExpr("pool", "true AS is_stuck"), "pool", "stuck-pools"
        )
        flagged_groups = stalled_pools.join(
            large_pools.join(groups, "node", "left"), "node", "left"
        )
        yield flagged_groups.filter("before IS NULL OR is_stuck").select(*columns)
        split_groups = stalled_pools.join(subgroups, "node", "left").filter(
            "is_stuck IS NULL"
        )
        groups = split_groups.select(*columns, col("leader").alias("pool"))


def _build_cross_tiles(members: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Build tiles covering every node pair in a group, except pairs in its largest component."""
    layouts = SkewSafeLookup(
        _plan_tile_layouts(members, settings).filter("rest_blocks > 0"),
        "leader",
        "layouts",
    )

    # Blocks outside the main component are numbered first. Each is paired with every other block.
    in_main = col("component") == col("main")
    rest_blocks = col("rest_blocks")
    block = when(in_main, rest_blocks + _assign_block("main_blocks")).otherwise(
        _assign_block("rest_blocks")
    )
    n_partners = when(in_main, rest_blocks).otherwise(rest_blocks + col("main_blocks"))
    tile = sort_array(array("block", "partner"))
    return (
        layouts.join(members, "node")
        .withColumn("block", block)
        .withColumn("partner", explode(F.sequence(lit(0), n_partners - 1)))
        .filter("block != partner")
        .select("leader", tile.alias("tile"), "node", "component")
    )


def _links(
    tiles: DataFrame, candidates: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges connecting the components that contain similar nodes within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = merge_similar(tile["text"].combine_chunks(), old_labels, settings)
        if tile.nbytes > PORTION_BYTES:
            release_memory()
        changed_labels, indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {
                "node": changed_labels,
                "neighbour": new_labels[old_labels != new_labels][indices],
            }
        )

    tile_texts = tiles.join(candidates.drop("n_shingles"), "node").drop("node")
    return tile_texts.groupBy("leader", "tile").applyInArrow(
        find_tile_edges, "node long, neighbour long"
    )


def merge_similar(
    texts: pa.Array, labels: np.ndarray, settings: NearDedupSettings
) -> np.ndarray:
    """Assign the smallest of their labels to texts that are linked directly or transitively.

    A pair is compared only while its labels differ. To be linked, it must share a band, have an
    estimated similarity near or above the threshold, and meet the threshold on its full sets.
    """
    shingles = Shingles(texts, settings.shingle_words)
    # Recomputing the candidates' sketches is cheaper than fetching them from the full sketch table.
    shingle_sets = shingles.exact_sets()
    sketches = hyperminhash.sketch(shingles.hashed_sets())
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    offsets = np.cumsum(sizes) - sizes
    shingle_ids = np.concatenate(shingle_sets)
    band_keys = hyperminhash.band_keys(sketches, settings.band_rows)
    numerator, denominator = settings.ratio
    margin = _ESTIMATE_MARGIN * np.sqrt(settings.threshold * (1 - settings.threshold))

    labels = labels.copy()
    in_set = np.zeros(shingle_ids.max() + 1, bool)
    for i, size in enumerate(sizes[:-1]):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        candidates = candidates[(band_keys[candidates] == band_keys[i]).any(axis=1)]
        if not len(candidates):
            continue
        estimates, n_buckets = hyperminhash.estimate_jaccard(
            sketches[i], size, sketches[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimates >= settings.threshold - margin / np.sqrt(n_buckets)
        ]

        in_set[shingle_sets[i]] = True
        hits = in_set[shingle_ids[ragged_range(offsets[candidates], sizes[candidates])]]
        in_set[shingle_sets[i]] = False
        n_common = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matches = candidates[
            n_common * denominator >= (size + sizes[candidates] - n_common) * numerator
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[i])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
