"""Markup-based removal of boilerplate that text density alone can't tell from main content.

Long notices and user comments also have a high text-to-tag ratio. They are detected by their tag,
role, class or id, by a label such as "Advertisement", or by belonging to a series of posts with
bylines.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from claimsift.llm.dom import HEADINGS, Element, Page

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_TAGS = frozenset("aside dialog footer menu nav".split())
_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disqus footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" describe the surrounding layout, not the element itself.
_MODIFIER_CLASS = re.compile(r"(?<![A-Za-z])(?:has|no|with|without)(?![a-z])\S*")
# Leading labels of ad and comment containers in English, German, French and Spanish.
_ADVERT_LABEL = re.compile(
    r"(?i)(advertisement|sponsored|anzeige|werbung|publicité|publicidad):?"
)
_COMMENTS_LABEL = re.compile(
    r"(?i)(\d+ |reader )?(comments|kommentare|commentaires|comentarios)( ?\(\d+\))?:?"
    r"|\d+ (comment|replies|responses)|leave a (comment|reply)"
)
_MAX_ADVERT_CHARS = 300
_MAX_SIGNATURE_CHARS = 60
_MIN_POSTS = 3


def remove_boilerplate(page: Page) -> list[Element]:
    """Return candidate main-content elements, body first. Page metrics must already be computed."""
    body, *descendants = page.elements
    boilerplate = {*_find_labelled_containers(page), *_find_comment_threads(page)}
    content = {body}
    for element in descendants:
        if (
            element.parent in content
            and element not in boilerplate
            and not _has_boilerplate_markup(element, body)
        ):
            content.add(element)
    return [element for element in page.elements if element in content]


def _has_boilerplate_markup(element: Element, body: Element) -> bool:
    attributes = element.attributes
    if element.tag in _TAGS or attributes.get("role") in _ROLES:
        return True
    # Some sites wrap the whole article in a form, or in a class such as "sidebar-left".
    if element.has_title and (
        element.article is element or 2 * element.chars > body.chars
    ):
        return False
    if element.tag == "form":
        return not element.links or element.chars < 0.9 * body.chars
    names = f"{element.tag} {attributes.get('class', '')} {attributes.get('id', '')}"
    tokens = {
        token.lower() for token in _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", names))
    }
    return ("header" in tokens and element.article is None) or not tokens.isdisjoint(
        _WORDS
    )


def _find_labelled_containers(page: Page) -> Iterator[Element]:
    """Yield small containers that start with an ad label and containers with a comments heading."""
    for container in page.elements:
        run = container.first_run
        if run and run.element.box is container and not container.has_title:
            label = run.text.strip()
            is_advert = (
                container.chars <= _MAX_ADVERT_CHARS and _ADVERT_LABEL.fullmatch(label)
            )
            is_thread = run.element.block_tag in HEADINGS and _COMMENTS_LABEL.fullmatch(
                label
            )
            if is_advert or is_thread:
                yield container


def _find_comment_threads(page: Page) -> Iterator[Element]:
    """Yield similar sibling posts that follow a paragraph, and parents that contain little else.

    If no paragraph precedes the posts, as in a forum, they are treated as main content.
    """
    first_paragraph = next(
        (run for run in page.runs if run.element.tag == "p" and run.text.strip()), None
    )
    post_groups = defaultdict(list)
    for post in _find_posts(page):
        first_element = post.first_run.element
        post_groups[
            post.parent, post.tag, first_element.look, first_element.parent.tag
        ].append(post)
    for (parent, *_), posts in post_groups.items():
        if (
            len(posts) >= _MIN_POSTS
            and first_paragraph
            and first_paragraph.block < posts[0].first_run.block
        ):
            yield from posts
            if (
                not parent.has_title
                and parent.chars - _total_chars(posts) <= _MAX_SIGNATURE_CHARS
            ):
                yield parent


def _find_posts(page: Page) -> Iterator[Element]:
    """Yield containers whose text follows a byline: a short line with a link, time or cited name."""
    block_chars, byline_blocks = Counter(), set()
    for element, block, text in page.runs:
        block_chars[block] += len(text.strip())
        is_byline_marker = element.in_link or element.tag in ("cite", "footer", "time")
        if (
            is_byline_marker
            and element.block_tag not in HEADINGS
            and element.block_tag != "figcaption"
        ):
            byline_blocks.add(block)
    for container in page.elements:
        if (
            container.tag in ("article", "div", "li")
            and container.first_run
            and not container.has_title
        ):
            block = container.first_run.block
            if block in byline_blocks and block_chars[block] < min(
                container.chars, _MAX_SIGNATURE_CHARS
            ):
                yield container


def _total_chars(elements: list[Element]) -> int:
    return sum(element.chars for element in elements)
