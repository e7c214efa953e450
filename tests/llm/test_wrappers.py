"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from campuslake.llm import dom, queries, wrappers
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_words, read_dataset_columns, table

PAGE_SCHEMA = "page_id long, url string, html string"
LEGAL_BOILERPLATE = "These long terms are the same on every page of the site. " * 20

# Only the first layout labels its sections with semantic markup. In the next three, only DOM alignment separates
# template from content. In the last two, the user comments are longer than the article.
LAYOUTS = (
    "<header>{noise}</header><main><article><header><h1>{title}</h1><p>{noise}</p></header>{body}<div class='ad'>"
    "{noise}</div><section id='comments'><p>{noise}</section></article></main><aside>{noise}</aside>",
    "<div class='a'>{legal}</div>{extra}<div class='b'><h1>{title}</h1><div class='c'>{body}<div class='d'>"
    "Tell your friends</div></div><div class='e'><p>{noise}</div></div><div class='f'>{noise}</div>",
    "{extra}<div><ul><li><a href='/'>{noise}</a></ul></div><div><h1>{title}</h1>{body}</div><div><p>{legal}</div>",
    "<form><table><tr><td>{legal}<td><h1>{title}</h1>{body}<td><a href='/x'>{noise}</a></table></form>",
    "<div class='sidebar-layout'><div class='a'><h1>{title}</h1>{body}</div><div class='b'>{posts}</div></div>",
    "<article><h1>{title}</h1>{body}<div class='a'><h3>30 comments</h3>{posts}</div></article>",
)


def generate_site_pages(rng, layout_index, count):
    """Yield (page_id, url, html, expected_text) tuples for a site with the given layout."""
    for page in range(count):
        title, noise, *paragraphs = (
            " ".join(generate_words(rng, size))
            for size in (4, 5, *[20] * rng.randint(2, 6))
        )
        body = "".join(
            f"<p>{paragraph}" + rng.choice(("", "</p>")) for paragraph in paragraphs
        )
        extra = "<div>Today only</div>" * (page % 3 == 0)
        posts = f"<div class='c'><p>{noise}</p></div>" * 30
        source = LAYOUTS[layout_index].format(
            title=title,
            body=body,
            noise=noise,
            legal=LEGAL_BOILERPLATE,
            extra=extra,
            posts=posts,
        )
        yield 1000 * layout_index + page, f"https://site{layout_index}.example.com/{page}", source, "\n".join(
            [title, *paragraphs]
        )


def assert_extracts(spark, cases, induced_wrappers=None):
    extracted_df = wrappers.extract(
        table(spark, [case[:3] for case in cases], PAGE_SCHEMA), induced_wrappers
    )
    assert_same_rows(extracted_df.collect(), [(*case[:2], case[3]) for case in cases])


def test_extracts_exact_article_text_for_all_layouts_with_host_skew(
    spark, draw, large_tables
):
    cases = [
        case
        for layout_index, count in enumerate((6, 300, 12, 12, 5, 5))
        for case in generate_site_pages(draw, layout_index, count)
    ]
    assert LEGAL_BOILERPLATE.strip() in wrappers.main_text(
        next(generate_site_pages(draw, 3, 1))[2]
    )
    assert_extracts(spark, cases)


def test_wrappers_generalise_to_unseen_pages(spark, draw):
    induced_wrappers = wrappers.induce_wrappers(
        table(
            spark, [case[:3] for case in generate_site_pages(draw, 1, 8)], PAGE_SCHEMA
        )
    )
    assert_extracts(spark, list(generate_site_pages(draw, 1, 2)), induced_wrappers)


def test_preserves_text_of_edge_case_and_duplicate_pages(spark):
    duplicate_html = "<nav>Home</nav><div><h1>Same</h1><p>Text</div>"
    cases = [
        (page_id, "https://copies.example.com/", duplicate_html, "Same\nText")
        for page_id in (1, 1, 2, 3, None)
    ]
    cases += [
        (4, None, "<p>No host", "No host"),
        (5, "https://a.example.com/", None, ""),
        (6, "", "", ""),
    ]
    cases += [
        (7, "https://b.example.com/", "<p>word" * 50_000, "\n".join(["word"] * 50_000))
    ]
    cases += [(8, "https://b.example.com/", "<div>" * 5000 + "deep", "deep")]
    assert_extracts(spark, cases)
    assert_extracts(spark, [])


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;amp; b&#x21;&nbsp;\n c&lt;p&gt;", "a &amp; b! c<p>"),
        (
            "<title>x</title><script>var t='</p>'</script><style>p{}</style><!-- <p>no --><P>yes",
            "yes",
        ),
        (
            "<p><b>one<br><p>t<i>w</i>o <a title='a > b'>link</a> 1 < 2",
            "one\ntwo link 1 < 2",
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<p hidden>no<p>e<button>no</button></article>",
            "a\nb\nc\nd\ne",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("plain text <unfinished", "plain text"),
    ],
    ids=["references", "invisible", "inline", "order", "huge reference", "unfinished"],
)
def test_parses_html_like_a_browser(source, text):
    assert wrappers.main_text(source) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> </div> <div> <a> </a> <span> </span> x < > <!-- ='".split()
        )
    )
)
def test_handles_malformed_html_at_any_depth(fragments):
    for depth in (0, dom.MAX_DEPTH - 1):
        assert "\n\n" not in wrappers.main_text("<div>" * depth + "".join(fragments))


def test_tree_matching_aligns_same_tag_nodes_by_subtree():
    menu = ("div", (("ul", ()),))
    article = ("div", (("h1", ()), ("p", ())))
    size, matching = dom.match_trees(("body", (article,)), ("body", (menu, article)))
    assert (size, matching) == (4, {0: (1, {0: (0, {}), 1: (1, {})})})


def test_page_texts_query_returns_article_text_blocks(spark, extract):
    expected = []
    for page_id, url, source in read_dataset_columns(
        extract, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, str(extract)).collect(), expected)
