"""Separate a page's main content from other non-template slots, such as ads and comments."""

from collections.abc import Sequence
from typing import NamedTuple

from askfolio.llm.tree_matching import Tree

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)
# Words indicating that a class describes the layout rather than the element, as in "has-sidebar".
_LAYOUT_WORDS = frozenset("has no with without".split())
_ARTICLE_TAGS = ("article", "main")

_MENU_LINK_DENSITY = 0.8
_MIN_MARKED_REGION_RATIO = 1 / 4
_MIN_REGION_RATIO = 2 / 3


class SlotStats(NamedTuple):
    """Statistics for one node, averaged over a host's pages."""

    is_template: bool = False
    chars: float = 0
    link_chars: float = 0


def flag_boilerplate_nodes(tree: Tree, char_counts: Sequence[float]) -> list[bool]:
    """Flag each node that the markup identifies as boilerplate.

    Markup hints are ignored on an element containing most of the text and an ``h1`` or ``main``.
    """
    subtree_chars = tree.totals(char_counts)
    has_h1_or_main = tree.totals([tag in ("h1", "main") for tag in tree.tags])
    in_article = tree.inherited([tag in _ARTICLE_TAGS for tag in tree.tags])

    def has_boilerplate_markup(node: int) -> bool:
        tag, names = tree.tags[node], tree.names[node]
        if has_h1_or_main[node] and 2 * subtree_chars[node] > subtree_chars[0]:
            return False
        has_boilerplate_name = (
            bool(names & _BOILERPLATE_WORDS) and not names & _LAYOUT_WORDS
        )
        is_page_header = (tag == "header" or "header" in names) and not in_article[node]
        return tag in _BOILERPLATE_TAGS or has_boilerplate_name or is_page_header

    return tree.inherited(
        [has_boilerplate_markup(node) for node in range(len(char_counts))]
    )


def flag_content_nodes(
    tree: Tree, slots: Sequence[SlotStats], trust_markup: bool = True
) -> list[bool]:
    """Flag each node whose own text is part of the main content.

    Content nodes are the non-template slots in a single region: an ``article`` or ``main`` element,
    or else the smallest element containing the headline and most of the non-template text. Outside
    ``article`` and ``main``, a slot with high link density is treated as a menu.
    """
    nodes = range(len(slots))
    all_false = [False] * len(slots)
    is_boilerplate = (
        flag_boilerplate_nodes(tree, [slot.chars for slot in slots])
        if trust_markup
        else all_false
    )
    is_article = (
        [tag in _ARTICLE_TAGS for tag in tree.tags] if trust_markup else all_false
    )
    in_article = tree.inherited(is_article)
    candidates = [
        node for node in nodes if slots[node].chars and not is_boilerplate[node]
    ]
    # If nothing in the article varies, the pages are duplicates, so its text counts as content.
    is_duplicate = all(
        slots[node].is_template for node in candidates if in_article[node]
    )

    weights = [0.0] * len(slots)
    for node in candidates:
        slot, is_headline = slots[node], tree.tags[node] == "h1"
        if in_article[node]:
            is_content = is_duplicate or is_headline or not slot.is_template
        else:
            is_menu = (
                slot.link_chars >= _MENU_LINK_DENSITY * slot.chars and not is_headline
            )
            is_content = not (slot.is_template or is_menu)
        weights[node] = slot.chars * is_content

    headlines = [node for node in nodes if weights[node] and tree.tags[node] == "h1"]
    headline = max(headlines, key=in_article.__getitem__, default=None)
    region = _find_content_region(
        tree, weights, headline, [node for node in nodes if is_article[node]]
    )
    in_region = tree.inherited([node in (region, headline) for node in nodes])
    return [bool(weight) and is_inside for weight, is_inside in zip(weights, in_region)]


def _find_content_region(
    tree: Tree, weights: list[float], headline: int | None, article_nodes: list[int]
) -> int:
    subtree_chars = tree.totals(weights)
    has_headline = tree.totals([node == headline for node in range(len(weights))])
    if article_nodes := [
        node
        for node in article_nodes
        if subtree_chars[node] > _MIN_MARKED_REGION_RATIO * subtree_chars[0]
    ]:
        return max(
            article_nodes,
            key=lambda n: (
                tree.tags[n] == "article",
                has_headline[n],
                subtree_chars[n],
            ),
        )
    region = max(range(len(weights)), key=weights.__getitem__)
    while region and (
        tree.tags[region] == "p"
        or subtree_chars[region] < _MIN_REGION_RATIO * subtree_chars[0]
        or has_headline[region] < has_headline[0]
    ):
        region = tree.parents[region]
    return region
