"""Main-text extraction from web pages using composite text density.

Main content has many characters per tag and little link text. The element with the highest sum of
child densities is the core of the article, and the minimum density on its path to the body is the
threshold that other content must reach. See Sun, Song and Liao, "DOM based content extraction via
text density", SIGIR 2011.

Density can't distinguish an article from a long notice or a user comment, so recognisable
boilerplate is removed first (see ``surroundings``). Markup also constrains the selection: a core
inside an ``article`` element selects that whole element, and outside the container that holds both
core and headline, only containers with the same markup signature as the core are included.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from claimsift.llm.batches import add_batch_columns
from claimsift.llm.corpus import text_or_empty
from claimsift.llm.dom import CONTAINERS, Element, Page, parse_page
from claimsift.llm.surroundings import remove_boilerplate

# A container whose signature differs from the core's needs this share of the core's density sum.
_MIN_SHARE_OF_CORE = 0.2
# Prose under a headline becomes the core if it has this share of the highest density sum.
_MIN_SHARE_AT_HEADLINE = 0.05
_PARAGRAPH_CHARS = 100


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the main content of each page's full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines in document order. Null or empty HTML, or a page without
    content, yields an empty string. Malformed and deeply nested markup is parsed on a best-effort
    basis. Density ties go to the first element. All rows, including duplicates, and all columns
    are preserved, except that an existing ``text`` is replaced. Empty input yields empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[main_text(page_html) for page_html in html_batch.to_pylist()]]

    return add_batch_columns(pages, text_or_empty(html), "text string", extract_batch)


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    _compute_subtree_stats(page, page.elements)
    page_density = composite_density(page.elements[0], page.elements[0])
    elements = remove_boilerplate(page)
    _compute_subtree_stats(page, elements)
    content = _select_content(elements, page_density)
    runs_by_block = groupby(
        (run for run in page.runs if run.element in content), lambda run: run.block
    )
    blocks = (
        " ".join("".join(run.text for run in block).split())
        for _, block in runs_by_block
    )
    return "\n".join(filter(None, blocks))


def composite_density(element: Element, body: Element) -> float:
    """Return characters per tag, weighted up for elements with few links and down for many."""
    if not element.chars:
        return 0.0
    chars, tags = element.chars, max(element.tags, 1)
    link_chars = max(element.link_chars, 1)
    links = max(element.links, 1)
    non_link_chars = max(chars - element.link_chars, 1)
    expected_link_chars = body.link_chars / body.chars * chars
    base = math.log(chars / non_link_chars * link_chars + expected_link_chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / links, base)


def _compute_subtree_stats(page: Page, elements: list[Element]) -> None:
    """Recompute subtree character, tag and link counts, aggregating over ``elements`` only."""
    for element in page.elements:
        element.chars = element.link_chars = element.tags = element.links = 0
    for run in page.runs:
        chars = len(run.text.strip())
        run.element.chars += chars
        run.element.link_chars += chars * run.element.in_link
        ancestor = run.element
        while chars and ancestor and not ancestor.first_run:
            ancestor.first_run, ancestor = run, ancestor.parent
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + 1
        parent.links += element.links + (element.tag == "a")
        parent.has_title |= element.has_title or element.tag in ("h1", "main")


def _select_content(elements: list[Element], page_density: float) -> set[Element]:
    """Return the main-content elements; ``elements`` must be in document order, body first.

    ``page_density`` is the density of the body before boilerplate removal.
    """
    body = elements[0]
    density = {element: composite_density(element, body) for element in elements}
    sums = _density_sums(elements, density)
    densest = _densest_containers(elements, sums)
    headlines = _headlines(elements)
    core = _find_core_container(elements, headlines, sums, densest)
    core_path = set(core.path_to_body())
    threshold = min(page_density, *map(density.get, core_path))
    subtree = _find_article_subtree(elements, headlines, core)

    def is_core_continuation(container: Element) -> bool:
        matches_core = container.look == core.look and (
            "class" in container.attributes or container.tag == "section"
        )
        return matches_core or (
            container in subtree and sums[container] >= _MIN_SHARE_OF_CORE * sums[core]
        )

    scope = core.article or body
    visited = {scope}
    selected = {core, scope} if scope.tag == "article" else {core}
    for element in elements:
        if element.parent in visited and density[element] >= threshold:
            visited.add(element)
            if (
                element not in densest
                and element.parent in core_path
                and element in subtree
            ):
                selected.add(element)
            elif element in densest and is_core_continuation(densest[element]):
                selected.add(densest[element])
    # Add headlines explicitly, since they are too short to reach the density threshold.
    selected.update(
        h
        for h in headlines
        if h in subtree and (h.article is scope or h.parent in core_path)
    )

    content = set()
    for element in elements:
        if (element in selected or element.parent in content) and not _is_link_list(
            element
        ):
            content.add(element)
    return content


def _headlines(elements: list[Element]) -> list[Element]:
    """Return the ``h1`` elements, or else a sole ``h2`` preceded by at most one paragraph."""
    h1s, h2s = (
        [e for e in elements if e.tag == tag and e.chars] for tag in ("h1", "h2")
    )
    if h1s or len(h2s) != 1:
        return h1s
    preceding = takewhile(lambda element: element is not h2s[0], elements)
    return h2s if sum(map(_is_paragraph, preceding)) <= 1 else []


def _is_paragraph(element: Element) -> bool:
    return element.tag == "p" and element.chars >= _PARAGRAPH_CHARS


def _find_core_container(
    elements: list[Element],
    headlines: list[Element],
    sums: dict[Element, float],
    densest: dict[Element, Element],
) -> Element:
    """Return the container with the highest density sum, preferring prose under a headline.

    The preference stops a container with many children from outscoring a short article.
    """
    paragraph_counts = Counter(
        element.parent for element in filter(_is_paragraph, elements)
    )
    core, candidates = densest[elements[0]], []
    for headline in headlines:
        article = headline.article
        if article and article.tag == "article" and article.chars > 2 * headline.chars:
            candidates += [] if headline.link_chars else [densest[article]]
        elif (
            headline.box
            and paragraph_counts[headline.box] > 1 >= paragraph_counts[core]
        ):
            candidates.append(densest[headline.box])
    best_candidate = max(candidates, key=sums.get, default=core)
    return (
        best_candidate
        if sums[best_candidate] >= _MIN_SHARE_AT_HEADLINE * sums[core]
        else core
    )


def _find_article_subtree(
    elements: list[Element], headlines: list[Element], core: Element
) -> set[Element]:
    """Return the smallest subtree with the core and a headline, or all elements if none exists."""
    with_headline = {elements[0], *headlines}
    for element in reversed(elements):
        if element in with_headline:
            with_headline.add(element.parent)
    subtree = {
        next(ancestor for ancestor in core.path_to_body() if ancestor in with_headline)
    }
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _density_sums(
    elements: list[Element], density: dict[Element, float]
) -> dict[Element, float]:
    """Sum the child densities of each element, treating its direct text as an extra paragraph."""
    sums = dict.fromkeys(elements, 0.0)
    direct_chars = {element: element.chars for element in elements}
    for element in elements[1:]:
        sums[element.parent] += density[element]
        direct_chars[element.parent] -= element.chars
    for element, chars in direct_chars.items():
        paragraph = Element("p", chars=chars, link_chars=chars * element.in_link)
        sums[element] += composite_density(paragraph, elements[0])
    return sums


def _densest_containers(
    elements: list[Element], sums: dict[Element, float]
) -> dict[Element, Element]:
    """Map each element to the container in its subtree with the highest density sum.

    Ties go to the first container. Elements whose subtree has no container are omitted.
    """
    densest: dict[Element, Element] = {}
    for element in reversed(elements):
        if element.tag in CONTAINERS:
            densest[element] = max(element, densest.get(element, element), key=sums.get)
        if element in densest and element.parent:
            current_best = densest.get(element.parent, densest[element])
            densest[element.parent] = max(densest[element], current_best, key=sums.get)
    return densest


def _is_link_list(element: Element) -> bool:
    # A single link in its own div is an advert or teaser, but in a table or list it is data.
    has_links = element.links > (element.tag != "div")
    return (
        element.tag in CONTAINERS
        and has_links
        and element.link_chars >= 0.8 * element.chars
    )
