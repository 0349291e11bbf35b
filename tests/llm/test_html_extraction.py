"""HTML extraction tests. All sites, pages and reader comments are synthetic."""

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from askfolio.llm import queries, tree_matching
from askfolio.llm.corpus import read_table
from askfolio.llm.html_extraction import (
    WrapperSettings,
    assign_slots,
    extract_main_text,
)
from askfolio.llm.page_trees import parse_page
from askfolio.llm.tree_matching import Tree, match_trees
from tests.compare import assert_same_rows, collect_rows
from tests.llm.documents import make_prose
from tests.plain import table

LEGAL_BOILERPLATE = (
    "All that is written here is provided as it is, without warranty of any kind. " * 3
)


def line(seed, n_words=30):
    return " ".join(make_prose(seed, n_words).split())


def article(seed):
    return [line(f"{seed}-{n}", 40 if n else 5) for n in range(3 + seed % 4)]


def blocks_to_html(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])


def assert_extracts(spark, pages, **options):
    """Assert the extracted text of ``pages``, a list of (url, html, expected blocks) tuples."""
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = collect_rows(
        extract_main_text(pages_df, WrapperSettings(**options)).select(
            "page_id", "text"
        )
    )
    assert_same_rows(
        actual, [(n, "\n\n".join(blocks)) for n, (*_, blocks) in enumerate(pages)]
    )


def parse_tree(page):
    return Tree(*parse_page(page)[:2])


def random_tree(rng):
    parents, path = [-1], [0]
    for node in range(1, rng.randint(1, 14)):
        del path[rng.randint(1, len(path)) :]
        parents.append(path[-1])
        path.append(node)
    return Tree(["body", *rng.choices(["div", "p"], k=len(parents) - 1)], parents)


@pytest.mark.parametrize("wide_row", [1, 32])
@pytest.mark.parametrize("seed", range(3))
def test_match_trees_finds_maximum_ordered_matching(seed, wide_row, monkeypatch):
    monkeypatch.setattr(tree_matching, "_WIDE_ROW", wide_row)
    rng = random.Random(seed)
    for left_tree, right_tree in (
        (random_tree(rng), random_tree(rng)) for _ in range(100)
    ):

        @cache
        def max_match_size(left_nodes, right_nodes):
            if not left_nodes or not right_nodes:
                return 0
            candidates = [
                max_match_size(left_nodes[1:], right_nodes),
                max_match_size(left_nodes, right_nodes[1:]),
            ]
            if left_tree.labels[left_nodes[0]] == right_tree.labels[right_nodes[0]]:
                subtree_matches = max_match_size(
                    tuple(left_tree.children[left_nodes[0]]),
                    tuple(right_tree.children[right_nodes[0]]),
                )
                candidates.append(
                    1
                    + subtree_matches
                    + max_match_size(left_nodes[1:], right_nodes[1:])
                )
            return max(candidates)

        matched = match_trees(left_tree, right_tree)
        assert len(matched) == max_match_size((0,), (0,))
        assert [matched[node] for node in sorted(matched)] == sorted(
            set(matched.values())
        )
        for left, right in matched.items():
            assert left_tree.labels[left] == right_tree.labels[right]
            assert (
                not left
                or matched[left_tree.parents[left]] == right_tree.parents[right]
            )


def test_match_trees_aligns_thousands_of_mixed_siblings():
    section = "<p>Text<ul><li>Item</ul><blockquote>Quote</blockquote>"
    left_tree = parse_tree(section * 1000)
    right_tree = parse_tree(f"<h1></h1>{section * 1100}")
    assert len(match_trees(left_tree, right_tree)) == len(left_tree.labels) == 4001


def test_inserted_element_does_not_shift_other_slots():
    pivot = parse_tree("<div><ul><li></ul></div><div><h1></h1><p><p></div>")
    page = parse_tree("<div></div><div><ul><li><li></ul></div><div><h1></h1><p></div>")
    slots = assign_slots("site", page, pivot)
    assert [slots[0], *slots[2:]] == assign_slots("site", pivot, pivot)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b> &amp;amp;\n\t&lt;c&gt;&nbsp;&#x1F642;<br>d",
            ["ab &amp; <c> 🙂 d"],
        ),
        (
            "one<P>two<DIV>three</div>four<hr>five",
            ["one", "two", "three", "four", "five"],
        ),
        ('<script>"</p>"</SCRIPT ><style>p{}</style>a<!-- <p>b --> < c', ["a < c"]),
        (
            '<p title="a>b">c<span hidden><span>d</span>e</span><svg/>f<button>g</p>h',
            ["cf", "h"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e", list("abcde")),
        (f"<![if x]>a&#{'9' * 5000};</i></div><!-- open", ["a\ufffd"]),
    ],
    ids=range(6),
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from('<p> </p> <div> </div> <li> <svg> </svg> <a > x " & <!'.split())
    )
)
def test_arbitrary_markup_parses_to_valid_tree(tokens):
    labels, parents, blocks = parse_page(" ".join(tokens))
    assert all(parent < node for node, parent in enumerate(parents))
    assert all(block.text and block.node < len(labels) for block in blocks)


def test_induces_templates_without_semantic_markup(spark, without_broadcasts):
    def make_div_page(seed):
        banner = "<div>We are closed on Monday.</div>" * (seed % 3 == 0)
        offer = f"<div>{line(f'offer {seed % 3}', 12)}</div>"
        return f"""{banner}<div><ul><li>Home<li>About us</ul></div>
            <div>{blocks_to_html(article(seed))}<p>Tell your friends!</p>{offer}<div>{LEGAL_BOILERPLATE}</div>"""

    def make_table_page(seed):
        return f"<table><tr><td>Our shop<td>{blocks_to_html(article(seed))}<tr><td>{LEGAL_BOILERPLATE * 9}</table>"

    pages = [
        (f"http://soup.example/{n}", make_div_page(n), article(n)) for n in range(30)
    ]
    pages += [
        (f"https://CELLS.example/{n}", make_table_page(n), article(n)) for n in range(2)
    ]
    # The same text can be boilerplate on one host and main content on another.
    pages += [
        (
            "http://law.example/",
            f"<div>{LEGAL_BOILERPLATE}</div>",
            [LEGAL_BOILERPLATE.strip()],
        )
    ]
    assert_extracts(spark, pages, trust_markup=False)


def test_induces_separate_wrapper_per_host_template(spark):
    def make_news_page(seed):
        return f"<div>{LEGAL_BOILERPLATE}</div><ul><li>Home</ul><section>{blocks_to_html(article(seed))}</section>"

    # The forum post occupies the same DOM position as the news pages' boilerplate.
    def make_forum_page(seed):
        return f"<div>{line(seed)}</div><table><tr><td>{LEGAL_BOILERPLATE * 3}</table><center>Log in</center>"

    pages = [
        (f"http://two.example/news/{n}", make_news_page(n), article(n))
        for n in range(8)
    ]
    pages += [
        (f"http://two.example/forum/{n}", make_forum_page(n), [line(n)])
        for n in range(3)
    ]
    pages += [("http://two.example/gone", None, [])] * 9
    assert_extracts(spark, pages, templates_per_host=3)


def test_removes_varying_boilerplate_and_keeps_duplicate_articles(spark):
    def make_page(seed, blocks, tag="article"):
        filler = (line(f"{i} {seed}") for i in range(6))
        return f"""<form><div class="page has-sidebar"><header>{next(filler)}</header>
            <div><a href="/">{next(filler)}</a></div>
            <{tag}>{blocks_to_html(blocks)}<div class="inlineAd">{next(filler)}</div></{tag}>
            <section id="comments"><article><p>{next(filler) * 20}</article></section>
            <aside>{next(filler)}</aside><form><label>{next(filler)}</label></form></div></form>"""

    def make_near_duplicate(seed):
        return [*article(3), f"Corrected on day {seed}."]

    pages = [
        (f"http://blog.example/{n}", make_page(n, article(n), "div"), article(n))
        for n in range(5)
    ]
    pages += [
        (f"http://same.example/{n}", make_page(n, article(1)), article(1))
        for n in range(4)
    ]
    pages += [
        (
            f"http://near.example/{n}",
            make_page(n, make_near_duplicate(n)),
            make_near_duplicate(n),
        )
        for n in range(4)
    ]
    pages += [("http://alone.example/", make_page(9, article(9)), article(9))]
    assert_extracts(spark, pages)


@pytest.mark.parametrize("trust_markup", [True, False])
def test_extracts_articles_from_sample_pages(spark, sample_dir, trust_markup):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    expected = []
    for row in table(sample_dir if trust_markup else data_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    if trust_markup:
        result_df = queries.main_texts(spark, sample_dir)
    else:
        pages_df = read_table(spark, data_dir, "pages")
        result_df = extract_main_text(pages_df, WrapperSettings(trust_markup=False))
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_handles_edge_case_rows(spark, kind):
    site_url = "http://odd.example/"
    paragraphs = [f"Paragraph {n}." for n in range(30_000)]
    pages = [
        (1, site_url, None, ""),
        (2, site_url, "", ""),
        (3, site_url, "<nav>Only a menu</nav>", ""),
        (4, None, "<p>No host<p>One of two", "No host\n\nOne of two"),
        (4, "nonsense", "<p>No host<p>Two of two", "No host\n\nTwo of two"),
        (None, None, None, ""),
        *[(5, site_url, "Bare 規則 🙂", "Bare 規則 🙂")] * 2,
        (6, site_url, "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (7, "http://deep.example/", "<div>" * 5000 + "Deep", "Deep"),
        (8, "http://deep.example/", "<div>" * 4000 + "<p>Deeper", "Deeper"),
    ] * (kind == "odd")
    clashing_columns = dict.fromkeys(
        ["site", "layout", "blocks", "row_no", "a.b"], lit("mine")
    )
    pages_df = spark.createDataFrame(
        pages, "page_id long, url string, html string, text string"
    )
    result_df = extract_main_text(
        pages_df.withColumns(clashing_columns | {"text": lit("mine")})
    )
    assert_same_rows(
        collect_rows(result_df),
        [(page_id, url, text, len(text)) for page_id, url, _, text in pages],
    )
