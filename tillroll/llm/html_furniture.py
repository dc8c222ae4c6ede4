"""Detect and remove page boilerplate, such as menus, ads and comments, based on the page's markup."""

import re
from collections import defaultdict

from tillroll.llm.html_blocks import HEADING_TAGS, Element

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright footer gdpr header masthead menu modal nav navigation newsletter notice pagination popup promo
    related replies reply respond share sidebar social sponsor sponsored subscribe widget""".split()
)
# Prefixes and suffixes that may be concatenated with a boilerplate keyword, as in "topnav" or "commentlist".
POSITION_PREFIXES = frozenset(
    "bottom left main page right side site sub top user".split()
)
CONTAINER_SUFFIXES = frozenset(
    "area bar block box container form links list section slot unit wrap wrapper".split()
)
# Leading words of class names that describe an element's state or topic rather than its purpose, e.g. "has-sidebar".
QUALIFIERS = frozenset("category has no tag topic with without".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_NAME_PART = re.compile(
    "(?:{})?(?:{})(?:{})?".format(
        *map("|".join, (POSITION_PREFIXES, BOILERPLATE_NAMES, CONTAINER_SUFFIXES))
    )
)
_ADVERT_LABEL = re.compile(
    r"(advertisement|sponsored( content)?|anzeige|publicidad|publicité):?",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies)( \(\d+\))?:?|\d+ responses?", re.IGNORECASE
)
# Maximum blocks in an element too small to be an article: a label and a line or two, or a headline, lead and byline.
_SMALL_ELEMENT_BLOCKS = 3


def remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Return the page's elements, root first, excluding boilerplate elements and their descendants.

    Two kinds of element are kept regardless of class or id: an article's title container, and a wrapper that
    contains the headline and most of the page's text.
    """
    root, *descendants = elements
    paragraph_parents = {
        element.parent for element in descendants if element.tag == "p"
    } - {root}
    in_landmark = {root: False}
    comments = _find_trailing_comments(descendants) | _find_nested_articles(elements)
    for element in descendants:
        if element.parent not in in_landmark or element in comments:
            continue
        if in_landmark[element.parent]:
            is_title_container = element.has_headline or element.tag == "header"
        else:
            is_title_container = (
                element.has_headline and element.parent in paragraph_parents
            )
        wraps_article = (
            element.has_headline
            and 2 * element.chars > root.chars
            and element.tag not in BOILERPLATE_TAGS
        )
        if is_title_container or wraps_article or not is_furniture(element):
            in_landmark[element] = (
                in_landmark[element.parent] or element.landmark is not None
            )
    return list(in_landmark)


def is_furniture(element: Element) -> bool:
    """Return whether an element is hidden, or is boilerplate based on its tag, role, names, heading or label."""
    get_attribute = element.attributes.get
    return (
        "hidden" in element.attributes
        or get_attribute("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(get_attribute("style", "")) is not None
        or element.tag in BOILERPLATE_TAGS
        or element.tag == "form"
        or get_attribute("role") in BOILERPLATE_ROLES
        or _has_boilerplate_name(element)
        or _starts_comment_section(element)
        or _is_labelled_advert(element)
    )


def _has_boilerplate_name(element: Element) -> bool:
    """Return whether the element's class, itemprop, id or aria-label marks it as boilerplate.

    Names inside code are only for syntax highlighting, and an id like "related-work" may just be a heading's slug.
    """
    if element.in_code or not element.attributes:
        return False
    get_attribute = element.attributes.get
    names = [
        _split_name(name)
        for name in f"{get_attribute('class', '')} {get_attribute('itemprop', '')}".split()
    ]
    id_parts = _split_name(get_attribute("id", ""))
    label_parts = _split_name(get_attribute("aria-label", ""))
    if BOILERPLATE_NAMES.issuperset(id_parts) or id_parts != _split_name(
        element.heading
    ):
        names.append(id_parts)
    if BOILERPLATE_NAMES.issuperset(label_parts):
        names.append(label_parts)
    return any(
        any(map(_BOILERPLATE_NAME_PART.fullmatch, parts)) and parts[0] not in QUALIFIERS
        for parts in names
    )


def _starts_comment_section(element: Element) -> bool:
    if element.has_headline or not _COMMENTS_HEADING.fullmatch(element.heading):
        return False
    return element.first.element.parent is element


def _is_labelled_advert(element: Element) -> bool:
    if (
        not 0 < element.blocks <= _SMALL_ELEMENT_BLOCKS
        or element.has_headline
        or not _ADVERT_LABEL.fullmatch(element.first.text)
    ):
        return False
    return element is element.first.element or (
        element.heading != "" and element is element.first.element.parent
    )


def _find_trailing_comments(elements: list[Element]) -> set[Element]:
    """Find headings like "3 comments" and their later siblings, unless a same- or higher-level heading follows."""
    sections_by_parent: dict[Element, list[Element]] = {}
    for element in elements:
        section = sections_by_parent.get(element.parent)
        if section and (
            element.has_headline
            or (element.tag in HEADING_TAGS and element.tag <= section[0].tag)
        ):
            del sections_by_parent[element.parent]
        if element.parent in sections_by_parent:
            section.append(element)
        elif element.tag in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(
            element.heading
        ):
            # Near the top of its parent, such a heading is only a comment count for the article that follows.
            if (
                not element.has_headline
                and element.first.number - element.parent.first.number
                > _SMALL_ELEMENT_BLOCKS
            ):
                sections_by_parent[element.parent] = [element]
    return {element for section in sections_by_parent.values() for element in section}


def _find_nested_articles(elements: list[Element]) -> set[Element]:
    """Find articles nested in one with its own headline and body text, the HTML convention for user comments."""
    root, *descendants = elements
    closest_article = {root: None}
    nested_articles = defaultdict(list)
    for element in descendants:
        outer = closest_article[element.parent]
        closest_article[element] = element if element.tag == "article" else outer
        if (
            outer
            and outer.has_headline
            and element.tag == "article"
            and not element.has_headline
        ):
            nested_articles[outer].append(element)
    return {
        article
        for outer, articles in nested_articles.items()
        if (first_block := articles[0].first)
        and first_block.number - outer.first.number > _SMALL_ELEMENT_BLOCKS
        for article in articles
    }


def _split_name(name: str) -> list[str]:
    return [part.lower() for part in _NAME_PART.findall(name)]
