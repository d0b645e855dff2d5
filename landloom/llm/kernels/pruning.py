"""Boilerplate removal that prunes low-importance DOM subtrees using node scores from the site style tree."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from landloom.llm.kernels.dom import HEADINGS, Element, Page

# Minimum importance needed to keep a subtree inside and outside the article body, respectively.
MIN_IMPORTANCE = 0.35
MIN_IMPORTANCE_OUTSIDE = 0.85
# Presentation importance is weighted by 1 - ATTENUATION ** styles, so it counts more for nodes with more styles.
ATTENUATION = 0.9
# Text before the body counts as the article's lead if it has at least this fraction of the body paragraphs' weight.
LEAD_SHARE = 0.25

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie cookies
    copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
COMMENT_SECTION_WORDS = frozenset(
    "comment comments disqus related replies reply".split()
)
CONTENT_WORDS = frozenset(
    "article body content entry main page post story wrap wrapper".split()
)
# Tags that make up prose content.
PROSE = HEADINGS | frozenset("blockquote dl figure ol p pre table ul".split())
PROSE_PARTS = frozenset(
    "caption dd dt figcaption li tbody td tfoot th thead tr".split()
)

_STATE_CLASS = re.compile(r"\b(?:has|no|with|tag|category)-\S+")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Node(NamedTuple):
    """A node in a site style tree. The defaults describe a node that appears on only one page."""

    styles: int = 0
    presentation: float = 1.0
    content: float = 1.0
    chars_per_page: float | None = None


def extract_article_text(page: Page, style_tree: Mapping[int, Node]) -> str:
    """Return the page's article text, one block per line."""
    elements = _remove_boilerplate(page.elements)
    nodes = {element.node: style_tree.get(element.node, Node()) for element in elements}
    chars, link_chars = Counter(), Counter()
    for element in elements:
        chars[element.node] += element.chars
        link_chars[element.node] += element.link_chars * (element.tag not in HEADINGS)
    non_link_ratios = {
        node: max(0.0, 1 - link_chars[node] / count)
        for node, count in chars.items()
        if count
    }
    content_scores = {
        node: nodes[node].content * ratio for node, ratio in non_link_ratios.items()
    }
    # Text repeated on every page keeps a small weight, since all of a site's pages may contain the same article.
    weights = {
        node: (content_scores[node] + 0.001 * non_link_ratios[node])
        * (nodes[node].chars_per_page or chars[node])
        for node in content_scores
    }

    paragraphs, kind_weights = _select_main_paragraphs(
        elements, weights, content_scores
    )
    if not paragraphs:
        return ""
    body = _find_article_body(paragraphs, elements)
    body_elements = _descendants(elements, [body])
    has_headline = any(element.tag == "h1" for element in body_elements)
    candidates = (
        []
        if has_headline
        else _candidates_outside_body(body, elements, kind_weights, content_scores)
    )

    importance = _composite_importance(elements, nodes, content_scores)
    non_link_means = _bottom_up_means(elements, non_link_ratios)
    selected, outside_elements = _ancestors([*paragraphs, *candidates[:1]]), set(
        candidates
    )
    for element in elements:
        if element.parent not in selected:
            continue
        # Score prose in the body by non-link ratio alone, so even a heading repeated in every article is kept.
        scores = (
            non_link_means
            if element in body_elements and _is_prose(element)
            else importance
        )
        if scores[element] >= (
            MIN_IMPORTANCE if element in body_elements else MIN_IMPORTANCE_OUTSIDE
        ):
            selected.add(element)
    selected &= body_elements | outside_elements
    return "\n".join(text for element, text in page.blocks if element in selected)


def _select_main_paragraphs(
    elements: list[Element], weights: dict[int, float], content_scores: dict[int, float]
) -> tuple[list[Element], dict[int, float]]:
    """Return the qualifying elements of the highest-weighted kind, if any, and the weight of every kind.

    Article paragraphs share a container, whereas comments and teasers each have their own and are down-weighted.
    """
    text_elements = [element for element in elements if element.chars]
    landmark_elements = _descendants(elements, _find_main_landmarks(elements))
    by_kind = defaultdict(list)
    for element in [
        element for element in text_elements if element in landmark_elements
    ] or text_elements:
        by_kind[element.kind].append(element)
    kind_weights = {
        kind: sum(weights[node] for node in {el.node for el in group})
        / math.sqrt(len({el.parent for el in group}))
        for kind, group in by_kind.items()
    }
    paragraphs = (
        by_kind[max(kind_weights, key=kind_weights.get)] if kind_weights else []
    )
    # In a layout without class or id names, a rotating ad has the same kind as the article but a lower score.
    threshold = max(
        [
            MIN_IMPORTANCE,
            *(
                MIN_IMPORTANCE_OUTSIDE * content_scores[element.node]
                for element in paragraphs
            ),
        ]
    )
    high_scoring = [
        element for element in paragraphs if content_scores[element.node] >= threshold
    ]
    has_article_markup = any(
        element in landmark_elements or element.tag == "h1" for element in text_elements
    )
    return high_scoring or (paragraphs if has_article_markup else []), kind_weights


def _candidates_outside_body(
    body: Element,
    elements: list[Element],
    kind_weights: dict[int, float],
    content_scores: dict[int, float],
) -> list[Element]:
    """Return elements outside the body that may belong to the article, starting with the article's first element.

    This covers everything from the headline or a high-weight lead up to the body, plus any trailing prose in the
    headline's container.
    """
    body_index = elements.index(body)
    max_weight = max(kind_weights.values())
    preceding = [
        el
        for el in elements[:body_index]
        if el.chars and content_scores[el.node] >= MIN_IMPORTANCE
    ]
    high_scoring = [
        el for el in preceding if content_scores[el.node] >= MIN_IMPORTANCE_OUTSIDE
    ]
    start_candidates = (
        [el for el in preceding if el.tag == "h1"][-1:]
        or [
            el
            for el in high_scoring
            if kind_weights.get(el.kind, 0) >= LEAD_SHARE * max_weight
        ]
        or [el for el in high_scoring[-1:] if el.tag in HEADINGS]
    )
    if not start_candidates:
        return []
    container = start_candidates[0].parent
    wraps_article = container and container.parent and container in _ancestors([body])
    trailing = [
        el
        for el in elements[body_index:]
        if wraps_article and el.parent is container and _is_prose(el)
    ]
    return [
        *elements[elements.index(start_candidates[0]) : body_index],
        *_descendants(elements, trailing),
    ]


def _is_prose(element: Element) -> bool:
    return (
        element.tag in PROSE_PARTS
        or element.tag == "h1"
        or element.tag in PROSE
        and not element.name
    )


def _composite_importance(
    elements: list[Element], nodes: dict[int, Node], content_scores: dict[int, float]
) -> dict:
    """Return each subtree's importance: its length-weighted mean score, boosted by its presentation diversity."""
    boosts = {
        key: (1 - ATTENUATION**node.styles) * node.presentation
        for key, node in nodes.items()
    }
    return _bottom_up_means(elements, content_scores, boosts)


def _bottom_up_means(
    elements: list[Element],
    values: dict[int, float],
    boosts: dict[int, float] | None = None,
) -> dict:
    """Compute the length-weighted mean of each element's own value and its children's means, bottom up.

    If ``boosts`` is given, each mean is moved toward 1 by its node's boost fraction.
    """
    chars = {element: element.chars for element in elements}
    totals = {
        element: element.chars * values.get(element.node, 0) for element in elements
    }
    means = {}
    for element in reversed(elements):
        mean = totals[element] / (chars[element] or 1)
        means[element] = mean + (1 - mean) * boosts[element.node] if boosts else mean
        if element.parent:
            chars[element.parent] += chars[element]
            totals[element.parent] += chars[element] * means[element]
    return means


def _find_article_body(paragraphs: list[Element], elements: list[Element]) -> Element:
    """Return the innermost ``article`` enclosing all the paragraphs, or else their lowest common container."""
    paragraph_counts = Counter(paragraphs)
    for element in reversed(elements):
        paragraph_counts[element.parent] += paragraph_counts[element]
    common_ancestors = [
        element for element in elements if paragraph_counts[element] == len(paragraphs)
    ]
    containers = [
        el
        for el in common_ancestors
        if el.tag == "td" or el.tag not in PROSE and el.tag not in PROSE_PARTS
    ]
    return (
        [element for element in common_ancestors if element.tag == "article"]
        or containers
    )[-1]


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Drop subtrees marked up as menus, footers or other boilerplate, unless they wrap the article."""
    chars = {element: element.chars for element in elements}
    for element in reversed(elements[1:]):
        chars[element.parent] += chars[element]
    main_ancestors = _ancestors(filter(_is_main, elements))
    headline_ancestors = _ancestors(
        element for element in elements if element.tag == "h1"
    )
    landmark_elements = _descendants(elements, _find_main_landmarks(elements))

    def is_boilerplate(element: Element) -> bool:
        words = _name_words(element) if element.attributes else frozenset()
        is_header = (
            element.tag == "header" or "header" in words and element.tag not in HEADINGS
        )
        is_flagged = (
            element.tag in BOILERPLATE_TAGS
            or element.attributes.get("role") in BOILERPLATE_ROLES
        )
        is_flagged |= not words.isdisjoint(COMMENT_SECTION_WORDS)
        if (
            not (is_header or is_flagged or words & BOILERPLATE_WORDS)
            or element in main_ancestors
        ):
            return False
        if is_header and (
            element in landmark_elements or words & CONTENT_WORDS - {"page", "main"}
        ):
            return False
        is_wrapper = (
            element in headline_ancestors
            and not is_header
            or words & CONTENT_WORDS
            and not is_flagged
        )
        return not (is_wrapper and 2 * chars[element] > chars[elements[0]])

    boilerplate = _descendants(elements, filter(is_boilerplate, elements))
    return [element for element in elements if element not in boilerplate]


def _name_words(element: Element) -> frozenset[str]:
    """Return the words in an element's classes and id, ignoring heading and section ids, which repeat the title."""
    id_is_title = (
        element.tag in HEADINGS
        or element.tag == "section"
        and element.attributes.get("id") != "comments"
    )
    names = f"{element.attributes.get('class') or ''} {'' if id_is_title else element.attributes.get('id') or ''}"
    return frozenset(
        word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", names))
    )


def _find_main_landmarks(elements: list[Element]) -> list[Element]:
    """Return the elements marked up as main content.

    If there are several ``article`` elements, those without a headline are treated as teasers and excluded.
    """
    articles = [element for element in elements if element.tag == "article"]
    if len(articles) > 1:
        articles = list(
            _ancestors(el for el in elements if el.tag == "h1").intersection(articles)
        )
    return articles + [
        el
        for el in elements
        if _is_main(el) or el.attributes.get("itemprop") == "articleBody"
    ]


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _descendants(elements: list[Element], roots: Iterable[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    descendants = set(roots)
    for element in elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _ancestors(leaves: Iterable[Element]) -> set[Element]:
    """Return ``leaves`` and all their ancestors."""
    ancestors = set()
    for element in leaves:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors
