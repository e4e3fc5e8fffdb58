"""Tokenize HTML into tags and text runs with a lenient single-pass parser, and annotate each with its context."""

import re
from collections.abc import Callable
from functools import lru_cache
from html import unescape
from operator import attrgetter
from string import digits
from typing import NamedTuple

from tillroll.llm.html_layout import SUBHEADINGS, Element, assign_element_flags

# Elements grouped by their role in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg template".split()
)

# Maps a start tag to the open elements it implicitly closes, where the standard makes their end tags optional.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# ARIA roles and class or id keywords that commonly indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

# Token zones: inside or outside the page's article or main element, or unmarked if the page has neither.
INSIDE, OUTSIDE, UNMARKED = "inside", "outside", "unmarked"

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1[^>]*+>?|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>=]++ | =)*+) >?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LAYOUT_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_CAMEL_CASE = re.compile(r"\b[A-Za-z][a-z]++(?:[A-Z][a-z]{2,}+)++\d*+\b")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_HEX_HASH = re.compile(r"[0-9a-f]{4,}")
_OVERLONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")


class Token(NamedTuple):
    """A tag or a text run. ``kind`` is the tag name, or ``link``, ``short``, ``medium`` or ``long`` for text."""

    zone: str
    kind: str
    text: str | None
    n_words: int
    is_furniture: bool


def tokenize(html: str) -> list[Token]:
    """Return a page's tokens in order, skipping comments, scripts and styles and decoding character references."""
    elements, raw_tokens = _parse(html)
    assign_element_flags(elements)
    is_inside = _select_content_predicate(
        [
            (e, n_words)
            for e, _, _, n_words in raw_tokens
            if n_words and not e.is_furniture
        ]
    )
    get_zone = (
        (lambda e: INSIDE if is_inside(e) else OUTSIDE)
        if is_inside
        else lambda e: UNMARKED
    )
    return [
        Token(get_zone(e), tag or _classify_text(e, n), text, n, e.is_furniture)
        for e, tag, text, n in raw_tokens
    ]


def _select_content_predicate(
    text_runs: list[tuple[Element, int]],
) -> Callable[[Element], bool] | None:
    """Return a predicate matching the articles, or else the main element, or ``None`` if neither qualifies.

    To rule out teasers, the matched elements must contain the headline or more than a quarter of the words.
    """
    for predicate in (attrgetter("is_article"), attrgetter("is_main")):
        matching_runs = [
            (element, n_words) for element, n_words in text_runs if predicate(element)
        ]
        has_headline = any(element.name == "h1" for element, _ in matching_runs)
        if has_headline or 4 * sum(n for _, n in matching_runs) > sum(
            n for _, n in text_runs
        ):
            return predicate
    return None


def _classify_text(element: Element, n_words: int) -> str:
    return (
        "link"
        if element.is_link
        else "short" if n_words < 5 else "medium" if n_words < 20 else "long"
    )


def _parse(
    html: str,
) -> tuple[list[Element], list[tuple[Element, str | None, str | None, int]]]:
    """Return all elements, parents first, and each tag or text with its element. Unmatched end tags close nothing."""
    current = Element("", None)
    elements, raw_tokens, n_open = [current], [], {}

    def close_element(name: str) -> Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            n_open[closed.name] -= 1
            if closed.name == name:
                return closed

    parts = [None, None, None, None, *_MARKUP.split(html)]
    for is_end_tag, name, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if name:
            name = name.lower()
            if is_end_tag:
                element = close_element(name) if n_open.get(name) else current
            elif (
                name in VOID_TAGS
                or attributes.endswith("/")
                and name not in BLOCK_TAGS
                and name != "a"
            ):
                element = current
            else:
                if name in BLOCK_TAGS and n_open.get("p"):
                    close_element("p")
                if name == "a" and n_open.get("a"):
                    close_element(name)
                while current.name in IMPLIED_END_TAGS.get(name, ()):
                    close_element(current.name)
                element = current = Element(
                    name,
                    current,
                    *_infer_element_flags(
                        name, attributes, bool(n_open.get("article"))
                    ),
                )
                elements.append(current)
                n_open[name] = n_open.get(name, 0) + 1
            raw_tokens.append((element, name, None, 0))
        if text:
            if "&" in text:
                text = unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))
            n_words = len(text.split())
            current.own_words += n_words
            if current.name in SUBHEADINGS and n_words and not current.heading:
                current.heading = text
            raw_tokens.append((current, None, text, n_words))
    return elements, raw_tokens


@lru_cache(maxsize=1024)
def _infer_element_flags(
    name: str, attributes: str, within_article: bool
) -> tuple[bool, ...]:
    """Infer flags from a start tag. In an article, a header contains the headline and a nested article is a comment."""
    raw_attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    attrs = {key: value.lower() for key, value in raw_attrs.items()}
    names = _tokenize_names(f"{raw_attrs.get('class', '')} {raw_attrs.get('id', '')}")
    hints = (
        (names & BOILERPLATE_NAMES)
        | ({name} & BOILERPLATE_TAGS)
        | ({attrs.get("role")} & BOILERPLATE_ROLES)
    )
    if within_article or names & {"article", "entry", "post"}:
        hints.discard("header")
    is_css_hidden = bool(_HIDING_STYLE.search(attrs.get("style", "")))
    is_hidden = is_css_hidden or "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_main = name == "main" or attrs.get("role") == "main"
    is_boilerplate = (
        bool(hints) or is_hidden or within_article and name == "article"
    ) and name not in ("html", "body")
    return (
        is_boilerplate,
        name == "article",
        is_main,
        name == "a" and "href" in attrs,
        is_main,
        name == "h1",
    )


def _tokenize_names(names: str) -> set[str]:
    """Split classes and ids like ``top-ad``, ``adSlot`` or ``comment12`` into words. ``x1ad2k`` yields no ``ad``."""
    hyphenated = _CAMEL_CASE.sub(
        lambda name: re.sub(r"\B(?=[A-Z])", "-", name[0]), names
    )
    parts = re.findall(
        "[a-z0-9]+", _LAYOUT_CLASS.sub("", f"{names} {hyphenated}".lower())
    )
    return {part.rstrip(digits) for part in parts if not _HEX_HASH.fullmatch(part)}
