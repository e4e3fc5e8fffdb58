"""Classify elements as article content or boilerplate by DOM structure when tags and classes are inconclusive."""

import re
from collections import Counter
from dataclasses import dataclass, field

SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())

# Maximum words in a comment's opening byline (author and date), and minimum words in an article (one paragraph).
BYLINE_WORDS = 8
PARAGRAPH_WORDS = 20

# Minimum link count and link density (fraction of words inside links) for a container to count as a menu.
MENU_LINKS = 3
MENU_SHARE = 0.8

# Common comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*+(?:(?:readers?|user)\W+)?"
    r"(?:comments?|replies|leave a (?:reply|comment)|kommentare?|commentaires?|comentarios?)[\d\W]*+",
    re.IGNORECASE,
)
_CONTAINERS = frozenset("div ol section td ul".split())


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. The parser sets the fields up to ``heading``.

    ``children`` lists only the children that contain words, and the ``n_*`` counts include descendants.
    """

    name: str
    parent: "Element | None"
    is_furniture: bool = False
    is_article: bool = False
    is_main: bool = False
    is_link: bool = False
    holds_main: bool = False
    holds_title: bool = False
    own_words: int = 0
    heading: str = ""
    n_words: int = 0
    n_links: int = 0
    n_link_words: int = 0
    children: list["Element"] = field(default_factory=list)


def assign_element_flags(elements: list[Element]) -> None:
    """Set the final flags on a page's elements in place. Parents must precede their children in ``elements``."""
    _aggregate_subtree_stats(elements)
    for element in elements[1:]:
        is_wrapper = (
            element.holds_main
            or element.holds_title
            and 2 * element.n_words > elements[0].n_words
        )
        is_boilerplate = element.is_furniture or _has_comments_heading(element)
        element.is_furniture = (
            element.parent.is_furniture or is_boilerplate and not is_wrapper
        )
        element.is_main |= element.parent.is_main
        element.is_link |= element.parent.is_link
    _select_main_articles(
        [
            element
            for element in elements
            if element.n_words and not element.is_furniture
        ]
    )
    for element in elements[1:]:
        element.is_furniture |= (
            element.parent.is_furniture
            or element.parent.is_article
            and _is_menu(element)
        )
        element.is_article |= element.parent.is_article


def _aggregate_subtree_stats(elements: list[Element]) -> None:
    for element in reversed(elements):
        element.n_words += element.own_words
        element.children.reverse()
        if element.is_link:
            element.n_links, element.n_link_words = 1, element.n_words
        if parent := element.parent:
            parent.holds_main |= element.holds_main
            parent.holds_title |= element.holds_title
            if element.n_words:
                parent.children.append(element)
                parent.n_words += element.n_words
                parent.n_links += element.n_links
                parent.n_link_words += element.n_link_words


def _select_main_articles(candidates: list[Element]) -> None:
    """Flag the main articles. If the first article has a headline, those without one count as comments or teasers."""
    articles = [element for element in candidates if element.is_article]
    if articles and articles[0].holds_title:
        main_articles = [article for article in articles if article.holds_title]
    elif articles and 4 * articles[0].n_words > candidates[0].n_words:
        main_articles = articles + _find_preceding_headline(articles[0])
    else:
        main_articles = _find_main_container(candidates) or articles
    for article in articles:
        article.is_article = False
    for article in main_articles:
        article.is_article = True


def _find_preceding_headline(article: Element) -> list[Element]:
    """Return the article's previous sibling if it is an ``h1``, unless the article starts with its own heading."""
    siblings = article.parent.children
    previous = siblings[: siblings.index(article)][-1:]
    return (
        []
        if _opens_with_subheading(article)
        else [element for element in previous if element.name == "h1"]
    )


def _find_main_container(candidates: list[Element]) -> list[Element]:
    """Find the smallest container with the headline and most of the prose, provided it contains no menu.

    As a side effect, comment threads that follow the headline and some text are flagged as boilerplate so they don't
    count as prose. The same structure alongside paragraphs is treated as a list within the article.
    """
    headline = next((element for element in candidates if element.name == "h1"), None)
    if headline is None:
        return []
    words_since_headline = -headline.n_words
    paragraph_parents = {
        element.parent for element in candidates if element.name == "p"
    }
    for element in candidates[candidates.index(headline) :]:
        follows_text = (
            words_since_headline >= PARAGRAPH_WORDS
            and element.parent not in paragraph_parents
        )
        element.is_furniture = (
            element.parent.is_furniture or follows_text and _is_comment_thread(element)
        )
        words_since_headline += 0 if element.is_link else element.own_words

    prose_words, menu_counts = Counter(), Counter()
    for element in reversed(candidates):
        if not element.is_furniture and not element.is_link:
            prose_words[element] += element.own_words
            menu_counts[element] += _is_menu(element)
            prose_words[element.parent] += prose_words[element]
            menu_counts[element.parent] += menu_counts[element]
    container, root = headline.parent, candidates[0]
    while container.parent and (
        2 * prose_words[container] <= prose_words[root] or _has_continuation(container)
    ):
        container = container.parent
    return (
        []
        if menu_counts[container] or container.n_words == root.n_words
        else [container]
    )


def _has_continuation(section: Element) -> bool:
    """Return whether the next non-boilerplate sibling continues the same text."""
    siblings = section.parent.children
    following = next(
        (
            sibling
            for sibling in siblings[siblings.index(section) + 1 :]
            if not sibling.is_furniture
        ),
        None,
    )
    if (
        following is None
        or following.n_links >= MENU_LINKS
        and any(map(_is_menu, [following, *following.children]))
    ):
        return False
    return following.name == "p" or _opens_with_subheading(following)


def _opens_with_subheading(element: Element) -> bool:
    while element.children and element.name not in SUBHEADINGS:
        element = element.children[0]
    return element.name in SUBHEADINGS


def _is_menu(element: Element) -> bool:
    return (
        element.n_links >= MENU_LINKS
        and element.name in _CONTAINERS
        and element.n_link_words >= MENU_SHARE * element.n_words
    )


def _has_comments_heading(element: Element) -> bool:
    if element.name not in _CONTAINERS or element.holds_title or not element.children:
        return False
    first = element.children[0]
    return (
        bool(_COMMENTS_HEADING.fullmatch(first.heading))
        and first.n_words <= len(first.heading.split()) + 1
    )


def _is_comment_thread(element: Element) -> bool:
    """Return whether the element consists of multiple entries that each have a byline and a body."""

    def is_comment(child: Element) -> bool:
        byline, *body = child.children or [child]
        return (
            child.name in ("article", "div", "li")
            and byline.n_words <= BYLINE_WORDS
            and byline.name not in ("h1", "h2", "h3")
            and any(part.name in ("blockquote", "div", "p") for part in body)
        )

    entries = [
        child
        for child in element.children
        if child.name not in SUBHEADINGS and not child.is_furniture
    ]
    return len(entries) > 1 and all(map(is_comment, entries))
