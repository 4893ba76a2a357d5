import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm import queries
from claimsift.llm.dom import Element
from claimsift.llm.extraction import composite_density, extract_main_text, main_text
from tests.support import assert_rows

# All pages in this module are synthetic.
STORY = [
    f"Paragraph {n} of the story goes on at some length, as prose does." * 3
    for n in range(4)
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in STORY)
LINKS = "<ul>" + "<li><a href='/'>Another page</a>" * 8 + "</ul>"


def test_composite_density_matches_formula():
    body = Element("body", chars=1000, link_chars=200)
    element = Element("div", chars=100, link_chars=20, tags=5, links=2)
    base = math.log(100 / 80 * 20 + 200 / 1000 * 100 + math.e)
    assert composite_density(element, body) == pytest.approx(20 * math.log(12.5, base))


def test_density_finds_article_without_semantic_markup():
    footer = "<div><p><a href='/'>Terms</a> <i>|</i> <b>2024</b></p></div>"
    page = f"<div>{LINKS}</div><div><div><h2>Title</h2>{PARAGRAPHS}<p>End.</div><div>{LINKS}</div>"
    assert main_text(f"{page}</div>{footer}").split("\n") == ["Title", *STORY, "End."]


def test_keeps_second_container_above_density_threshold():
    page = f"<div>{PARAGRAPHS}</div><div>{LINKS}</div><div><p>{STORY[0]}</p></div>"
    assert main_text(page).split("\n") == [*STORY, STORY[0]]


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_keeps_entire_article_with_uneven_sections(wrapper):
    short_text = (
        "A closing remark of a single sentence, which is much shorter than the rest."
    )
    sections = f"<section>{PARAGRAPHS}</section><section><h2>Last</h2><p>{short_text}</section>"
    page = f"<nav>{LINKS}</nav><{wrapper}><h1>Title</h1>{sections}</{wrapper}>"
    advert = "<div>Buy the best goods in town at the lowest prices ever.</div>"
    assert main_text(advert + page).split("\n") == ["Title", *STORY, "Last", short_text]


@pytest.mark.parametrize(
    "noise",
    [
        "<header><h1>Site</h1>{}</header>",
        "<footer>{}</footer>",
        "<aside>{}</aside>",
        "<form><label>{}</label></form>",
        "<div class='box cookieBanner'>{}</div>",
        "<section id=comments><article>{}</article></section>",
        "<div role=navigation>{}</div>",
        "<div style='DISPLAY: none'>{}</div>",
        "<script>var p = '{}'</script>",
        "<!-- {} -->",
    ],
)
def test_removes_boilerplate_longer_than_article(noise):
    boilerplate = noise.format(PARAGRAPHS * 3)
    assert (
        main_text(f"{boilerplate}<article><h1>Hi</h1><p>Short.</article>{boilerplate}")
        == "Hi\nShort."
    )


def test_keeps_content_wrapper_with_boilerplate_tag_or_class():
    page = f"<form><div class='with-sidebar'><h1>Title</h1>{PARAGRAPHS}</div></form>"
    assert main_text(page).split("\n") == ["Title", *STORY]
    assert (
        main_text(f"<article class=no-comments><h1>Hi</article><aside>{PARAGRAPHS}")
        == "Hi"
    )


@pytest.mark.parametrize(
    "wrapper", ["<form>{}</form>", "<div class='page has-sidebar'>{}</div>"]
)
def test_keeps_content_wrapper_without_headline(wrapper):
    assert (
        main_text(wrapper.format(f"{LINKS}<div>{PARAGRAPHS}</div>")).split("\n")
        == STORY
    )


COMMENT_HTML = "<p>" + "What a fine story this is, says a reader. " * 4 + "</p>"
COMMENT_THREADS = [
    f"<div><h3>12 comments</h3>{COMMENT_HTML * 12}</div>",
    "<div><h3>Your say</h3>"
    + f"<div><a href=/u>Reader</a> wrote:{COMMENT_HTML}</div>" * 20
    + "</div>",
    "<ol>" + f"<li><time>Today</time>{COMMENT_HTML}" * 20 + "</ol>",
    f"<article><footer>A reader</footer>{COMMENT_HTML}</article>" * 3,
]
ADVERTS = [
    "<div><small>Advertisement</small><p>The best goods in town.</p></div>",
    "<div><a href=/shop>Buy the best goods in town</a></div>",
]


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize("noise", COMMENT_THREADS + ADVERTS, ids=range(6))
def test_removes_comments_and_adverts_without_class_or_id(wrapper, noise):
    for inside, outside in (noise, ""), ("", noise):
        page = (
            f"{LINKS}<{wrapper}><h1>Title</h1>{PARAGRAPHS}{inside}</{wrapper}>{outside}"
        )
        assert main_text(page).split("\n") == ["Title", *STORY]


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_prefers_text_under_headline_to_many_small_containers(wrapper):
    comments = f"<div>{COMMENT_HTML}</div>" * 20
    page = f"<main><{wrapper}><h1>Title</h1>{PARAGRAPHS}</{wrapper}><div>{comments}</div></main>"
    assert main_text(page).split("\n") == ["Title", *STORY]


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize("box", ["<div>{}</div>", "<table><tr><td>{}</table>"])
def test_removes_unlabelled_notices_outside_headline_container(box, heading):
    notice = box.format("<p>" + "This site stores small files on your device. " * 4)
    article = box.format(f"<{heading}>Title</{heading}>{PARAGRAPHS}")
    assert main_text(notice + LINKS + article + notice).split("\n") == ["Title", *STORY]


def test_single_subheading_is_not_treated_as_headline():
    page = f"{LINKS}<div>{PARAGRAPHS}</div><div><h2>Part</h2>{PARAGRAPHS * 2}</div>"
    assert main_text(page).split("\n") == [*STORY, "Part", *STORY * 2]


def test_keeps_body_after_long_introduction():
    introduction = f"<div><h1>Title</h1>{PARAGRAPHS}</div>"
    page = f"{LINKS}<div>{introduction}<div>{PARAGRAPHS * 2}</div></div>"
    assert main_text(page).split("\n") == ["Title", *STORY * 3]


def test_keeps_standalone_posts_and_sections_with_linked_headings():
    posts = "".join(f"<div><time>Today</time><p>{text}</p></div>" for text in STORY)
    assert main_text(f"<main><h1>Title</h1>{posts}</main>").split("\n")[2::2] == STORY
    sections = "".join(
        f"<div><h2><a href=/x>Part</a></h2><p>{text}</p></div>" for text in STORY
    )
    assert (
        main_text(f"<article><p>Lead</p>{sections}</article>").split("\n")[2::2]
        == STORY
    )


def test_handles_blocks_whitespace_and_html_entities():
    page = (
        "<article><header><h1>A &amp; B</h1></header><div>"
        "<p>un<b>bro</b>ken \n\t <a href=x>link</a>"
        f"<p>&lt;p&gt; &#233;&#x1F600;<br>next<ul><li>one<li>two</ul>{PARAGRAPHS}{LINKS}tail</div>"
    )
    blocks = ["A & B", "unbroken link", "<p> é😀", "next", "one", "two", *STORY, "tail"]
    assert main_text(page).split("\n") == blocks


def test_handles_deeply_nested_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"
    assert main_text("<p><b>word" * 20_000) == "\n".join(["word"] * 20_000)
    assert main_text("<p>a&#" + "9" * 5_000 + ";b") == "a\ufffdb"


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<!--", '<a b="', "</", "<?", "<![", "<script>"]
)
def test_skips_long_unterminated_markup(unfinished):
    assert main_text("<p>1 < 2" + unfinished * 200_000) == "1 < 2"


def test_handles_quoted_attributes_and_mixed_case_tags():
    page = "<P TITLE='a>b' x=\"<\">one<svg/> two<DIV Class = ad>no</DIV><SCRIPT>a<b</Script >three"
    assert main_text(page) == "one two\nthree"


MARKUP = "<p> </p> <div> </div> <a href=x> </a> <li> <td> <tr> <![ ]]> <!-- <svg/> &# x < > <nav>"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP.split()), max_size=30))
def test_malformed_markup_yields_trimmed_blocks(fragments):
    text = main_text(" ".join(fragments))
    assert all(block == " ".join(block.split()) != "" for block in text.splitlines())


def test_handles_edge_case_rows(table):
    rows = [(1, None, 7), (2, "", 7), (None, "bare text", 7), *[(3, "<p>x", None)] * 2]
    pages_df = table("page_id bigint, html string, text int", rows)
    result_df = extract_main_text(pages_df).select("page_id", "text")
    assert_rows(result_df, [(1, ""), (2, ""), (None, "bare text"), (3, "x"), (3, "x")])
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_from_every_page(spark, data_dir, duck):
    expected = []
    for page_id, url, source in duck.sql(
        "SELECT page_id, url, html FROM pages"
    ).fetchall():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(f).split()) for f in fragments if f.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir), expected)
