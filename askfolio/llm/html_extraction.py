"""Extract the main text of web pages using per-host wrapper induction.

1. Parse each page into a collapsed tree. Pages of a host with the same tree share a *layout*.
2. Align each layout with its host's most common layout (the *pivot*) by simple tree matching.
   Aligned nodes share a *slot*; unmatched nodes derive theirs from their parent's slot and their
   own label. Layouts that match poorly belong to another template, and are aligned with that
   template's most common layout.
3. Count the texts in each slot across the host's deduplicated pages. A slot that is constant, or
   that only rotates through a few values, is template content. So is a constant block within a
   variable slot.
4. Build a *wrapper* for each layout that selects the variable slots forming the article, and apply
   it to the layout's pages.

Only layouts are aligned and only digests are counted, so the job tolerates any skew across hosts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_digest

from askfolio.llm.batches import portions, prepare_workers
from askfolio.llm.corpus import digest, repartition_small_input
from askfolio.llm.page_regions import (
    SlotStats,
    flag_content_nodes,
    flag_boilerplate_nodes,
)
from askfolio.llm.page_trees import parse_page
from askfolio.llm.skew import SkewSafeLookup
from askfolio.llm.tree_matching import Tree, match_trees
from askfolio.llm.urls import url_host
from askfolio.operators.rows import get_top_n_rows
from askfolio.workspace import materialize

BLOCK_SEPARATOR = "\n\n"

_SPARK_HASH_SEED = 42
_LAYOUT_KEY_BYTES = 16
_TEXT_DIGEST_TYPE = pa.struct({"digest": pa.int64(), "chars": pa.int32()})
_NODE_CONTENT_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "chars": pa.int32(),
        "link_chars": pa.int32(),
        "texts": pa.list_(_TEXT_DIGEST_TYPE),
    }
)
_PAGE_TYPE = pa.struct(
    {
        "tree": pa.struct(
            {"labels": pa.list_(pa.string()), "parents": pa.list_(pa.int32())}
        ),
        "blocks": pa.list_(pa.struct({"node": pa.int32(), "text": pa.string()})),
        "fillings": pa.list_(_NODE_CONTENT_TYPE),
        "fingerprint": pa.int64(),
    }
)


@dataclass(frozen=True)
class WrapperSettings:
    """Settings for template detection. Template content must occur on at least two distinct pages.

    Attributes:
        constant_share: A slot is constant if more than this fraction of its pages share one value.
        block_share: A block is constant if it occurs on at least this fraction of its slot's pages.
        rotation_uses: A slot rotates if its values occur on at least this many pages on average.
        trust_markup: Whether to use tags and classes such as ``article``, ``nav`` and ``comments``
            to choose among the variable slots. On a single-page host, all slots are variable.
        matched_share: Two layouts share a template if at least this fraction of either one matches.
        templates_per_host: Maximum templates per host. The last one takes all remaining layouts.
    """

    constant_share: float = 0.5
    block_share: float = 0.9
    rotation_uses: float = 8
    trust_markup: bool = True
    matched_share: float = 0.45
    templates_per_host: int = 4

    def __post_init__(self):
        if self.templates_per_host < 1:
            raise ValueError(
                f"a host needs at least one template, not {self.templates_per_host}"
            )


def extract_main_text(
    pages: DataFrame, settings: WrapperSettings = WrapperSettings()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each input row, including duplicates.

    The text is the article's blocks in document order, separated by blank lines. Null, empty or
    textless ``html`` gives an empty text, and HTML is never truncated by length or depth. A page
    whose ``url`` has no host is not compared with other pages. When choosing a host's pivot, ties
    between equally common layouts are broken by the smaller digest. Other columns are ignored, and
    empty input gives an empty result.
    """
    prepare_workers(pages.sparkSession)
    parsed = materialize(_parsed(pages, settings), "pages", compression="zstd")
    layouts = reduce(DataFrame.union, _align_layouts(parsed, settings))
    slot_stats = SkewSafeLookup(
        _compute_slot_stats(parsed, layouts, settings), "slot", "slots"
    )
    wrappers = SkewSafeLookup(
        _induce_wrappers(layouts, slot_stats, settings), "layout", "wrappers"
    )

    def is_content(block: Column) -> Column:
        role = col("roles")[block["node"]]
        return role["is_content"] & ~array_contains(
            role["constants"], xxhash64(block["text"])
        )

    text = array_join(F.filter("blocks", is_content)["text"], BLOCK_SEPARATOR)
    extracted = wrappers.join(parsed, "row_no").select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _parsed(pages: DataFrame, settings: WrapperSettings) -> DataFrame:
    @arrow_udf(from_arrow_type(_PAGE_TYPE))
    def parse_html(html_batch: pa.Array) -> pa.Array:
        def parse_chunk(chunk: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _extract_page_features(html or "", settings)
                    for html in chunk.to_pylist()
                ],
                _PAGE_TYPE,
            )

        return pa.concat_arrays(
            [pa.array([], _PAGE_TYPE), *map(parse_chunk, portions(html_batch))]
        )

    host = url_host(col("url"))
    site = when(host != "", host).otherwise(concat(lit("/"), "fingerprint"))
    return (
        repartition_small_input(pages.select("page_id", "url", "html"))
        .select("page_id", "url", parse_html("html").alias("page"))
        .select(
            "page_id", "url", "page.*", monotonically_increasing_id().alias("row_no")
        )
        .withColumn("site", site)
        .withColumn(
            "layout", digest(to_json(struct("site", "tree")), _LAYOUT_KEY_BYTES)
        )
    )


def _extract_page_features(html: str, settings: WrapperSettings) -> tuple:
    """Return a page's tree, text blocks, per-node text digests and content fingerprint."""
    labels, parents, blocks = parse_page(html)
    chars, link_chars, node_digests = (
        [0] * len(labels),
        [0] * len(labels),
        defaultdict(set),
    )
    for block in blocks:
        chars[block.node] += len(block.text)
        link_chars[block.node] += block.link_chars
        node_digests[block.node].add((_spark_xxhash64(block.text), len(block.text)))
    node_contents = [
        (node, chars[node], link_chars[node], sorted(digests))
        for node, digests in node_digests.items()
    ]
    if settings.trust_markup:
        is_boilerplate = flag_boilerplate_nodes(Tree(labels, parents), chars)
        node_digests = {
            node: digests
            for node, digests in node_digests.items()
            if not is_boilerplate[node]
        }
    fingerprint = _spark_xxhash64(str(sorted(set().union(*node_digests.values()))))
    return (
        (labels, parents),
        [block[:2] for block in blocks],
        node_contents,
        fingerprint,
    )


def _align_layouts(parsed: DataFrame, settings: WrapperSettings) -> Iterator[DataFrame]:
    """Yield one DataFrame per template, with each ``layout``, its ``tree`` and its nodes' ``slots``."""
    layouts = parsed.groupBy("layout", "site", "tree").count()
    for template_number in range(1, settings.templates_per_host + 1):
        min_match_ratio = (
            settings.matched_share
            if template_number < settings.templates_per_host
            else 0
        )
        aligned = materialize(
            _with_slots(layouts, template_number, min_match_ratio), "layouts"
        )
        yield aligned.where("slots IS NOT NULL").select("layout", "tree", "slots")
        layouts = aligned.where("slots IS NULL").drop("slots")
        if layouts.isEmpty():
            return


def _with_slots(
    layouts: DataFrame, template_number: int, min_match_ratio: float
) -> DataFrame:
    """Align layouts with their host's most common layout. Unmatched layouts get null ``slots``."""

    @arrow_udf("array<long>")
    def align_to_pivot(sites: pa.Array, trees: pa.Array, pivots: pa.Array) -> pa.Array:
        def iter_slots() -> Iterator[list[int] | None]:
            for site, tree, pivot in zip(sites, trees, pivots):
                tree_pair = Tree(**tree.as_py()), Tree(**pivot.as_py())
                yield assign_slots(
                    f"{site.as_py()}#{template_number}", *tree_pair, min_match_ratio
                )

        return pa.array(list(iter_slots()), pa.list_(pa.int64()))

    pivots = get_top_n_rows(layouts, ["site"], [desc("count"), "layout"], 1)
    pivots = SkewSafeLookup(
        pivots.selectExpr("site", "tree AS pivot"), "site", "pivots"
    )
    slots_col = align_to_pivot("site", "tree", "pivot").alias("slots")
    return pivots.join(layouts, "layout").select(*layouts.columns, slots_col)


def assign_slots(
    template_id: str, tree: Tree, pivot: Tree, min_match_ratio: float = 0
) -> list[int] | None:
    """Return a slot id for each node, shared by nodes at the same position across a template's pages.

    Return None if the matched fraction of both trees is below ``min_match_ratio``.
    """
    is_pivot = (tree.labels, tree.parents) == (pivot.labels, pivot.parents)
    nodes = range(len(tree.labels))
    matched = dict(zip(nodes, nodes)) if is_pivot else match_trees(tree, pivot)
    match_ratio = max(tree.share_of(matched), pivot.share_of(matched.values()))
    if match_ratio < min_match_ratio and not is_pivot:
        return None
    slots, path_counts = [], defaultdict(int)
    for node in nodes:
        if node in matched:
            slots.append(_spark_xxhash64(f"{template_id}/{matched[node]}"))
        else:
            path = f"{slots[tree.parents[node]]}/{tree.labels[node]}"
            path_counts[path] += 1
            slots.append(_spark_xxhash64(f"{path}/{path_counts[path]}"))
    return slots


def _compute_slot_stats(
    parsed: DataFrame, layouts: DataFrame, settings: WrapperSettings
) -> DataFrame:
    """Return each non-empty ``slot`` with its :class:`SlotStats` and constant block digests."""
    pages = parsed.select("site", "fingerprint", "layout", "fillings")
    deduplicated = get_top_n_rows(
        pages, ["site", "fingerprint"], [xxhash64("layout", "fillings")], 1
    )
    slot_contents = (
        SkewSafeLookup(layouts.select("layout", "slots"), "layout", "alignments")
        .join(deduplicated, "fingerprint")
        .select("slots", inline("fillings"))
        .selectExpr("slots[node] AS slot", "chars", "link_chars", "texts")
    )
    value_counts = slot_contents.groupBy("slot", xxhash64("texts")).agg(
        count("*").alias("uses"),
        *(F.sum(name).alias(name) for name in ("chars", "link_chars")),
    )
    n_pages, max_uses = F.sum("uses"), F.max("uses")
    is_constant = (max_uses > 1) & (max_uses > n_pages * settings.constant_share)
    is_rotating = count("*") * settings.rotation_uses <= n_pages
    slot_stats = value_counts.groupBy("slot").agg(
        (is_constant | is_rotating).alias("is_template"),
        *((F.sum(name) / n_pages).alias(name) for name in ("chars", "link_chars")),
        n_pages.alias("pages"),
    )
    slot_stats = SkewSafeLookup(slot_stats, "slot", "fillings")

    # Constant blocks occur on nearly every page, so a slot collects about one page's worth at most.
    block_counts = slot_contents.select("slot", inline("texts")).groupBy(
        "slot", "digest"
    )
    block_counts = block_counts.agg(
        count("*").alias("uses"), F.max("chars").alias("own_chars")
    )
    constant_blocks = (
        slot_stats.join(block_counts.where("uses > 1"), "digest")
        .where(col("uses") >= col("pages") * settings.block_share)
        .groupBy("slot")
        .agg(
            collect_list("digest").alias("constants"),
            F.sum("own_chars").alias("fixed_chars"),
        )
    )
    # If most of a variable slot is constant, the pages are near-duplicates of one article, so its
    # constant blocks are not treated as template content.
    template_digests = when(2 * col("fixed_chars") < col("chars"), col("constants"))
    joined = slot_stats.rows.join(constant_blocks, "slot", "left")
    return joined.select(
        "slot",
        struct(*SlotStats._fields).alias("role"),
        template_digests.alias("constants"),
    )


def _induce_wrappers(
    layouts: DataFrame, slot_stats: SkewSafeLookup, settings: WrapperSettings
) -> DataFrame:
    """Return each layout's ``roles``: the ``is_content`` flag and ``constants`` of every node."""

    @arrow_udf("array<boolean>")
    def classify_nodes(trees: pa.Array, roles: pa.Array) -> pa.Array:
        def iter_content_flags() -> Iterator[list[bool]]:
            for tree, node_roles in zip(trees, roles):
                node_stats = [SlotStats(**role or {}) for role in node_roles.as_py()]
                yield flag_content_nodes(
                    Tree(**tree.as_py()), node_stats, settings.trust_markup
                )

        return pa.array(list(iter_content_flags()), pa.list_(pa.bool_()))

    def build_role(is_content: Column, constants: Column) -> Column:
        constants_or_empty = coalesce(constants, array())
        return struct(
            is_content.alias("is_content"), constants_or_empty.alias("constants")
        )

    nodes = layouts.select("layout", posexplode("slots").alias("node", "slot"))
    sorted_nodes = sort_array(collect_list(struct("node", "role", "constants")))
    layout_nodes = (
        slot_stats.join(nodes, "layout", "left")
        .groupBy("layout")
        .agg(sorted_nodes.alias("nodes"))
    )
    return (
        layouts.join(layout_nodes, "layout")
        .withColumn("is_content", classify_nodes("tree", "nodes.role"))
        .select(
            "layout",
            zip_with("is_content", "nodes.constants", build_role).alias("roles"),
        )
    )


def _spark_xxhash64(text: str) -> int:
    """Hash a string to the same value as Spark's ``xxhash64``."""
    return int.from_bytes(xxh64_digest(text.encode(), _SPARK_HASH_SEED), signed=True)
