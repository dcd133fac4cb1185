"""Parse a web page into text blocks with a few features each. Blocks are not classified here.

A block is the text between two non-inline tags. Malformed markup is handled as a browser would handle it, as
far as it affects the text. Parsing takes linear time in the length of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from optionbook.functions.values import WHITE_SPACE
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Element markings, inferred from the tag name and attributes. FURNITURE means boilerplate.
FURNITURE = -1
UNMARKED = 0
MAIN_AREA = 1
ARTICLE = 2

# HTML tags grouped by how they affect text extraction.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rb rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript noframes noembed iframe".split()
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | set("p pre blockquote ul ol li dl dt dd figure figcaption".split())
_ENDED_BY_SIBLING = set("p li dt dd td th tr option".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form label menu nav select svg template video".split()
)

# Keywords that commonly identify page sections in class, id or role attributes.
_ADVERT_WORDS = set(
    "ad ads adv advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert aside banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie "
    "cookies copyright crumbs dialog disclaimer discussion feedback foot footer gdpr legal login masthead menu modal "
    "nav navbar navigation newsletter notice overlay pager pagination popup rail recommended related replies reply "
    "responses search share sharing side sidebar signup social subscribe tags teaser toolbar topbar widget".split()
)
_ARTICLE_WORDS = set("article entry post story".split())
_MAIN_WORDS = set("content main".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?<![\w-])(?:has|no|with|tag|category)[-_][\w-]*+")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SPACES = re.compile(f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.replace(' ', '')}]")

_Token = tuple[str, str, bool, str]


class Block(NamedTuple):
    """A text block. ``in_core`` is true inside the content root, and ``core_marking`` is that root's marking."""

    text: str
    words: int
    link_density: float
    is_heading: bool
    marking: int
    in_core: bool
    core_marking: int


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    parent: _Element | None
    marking: int = UNMARKED
    in_article: bool = False
    holds_title: bool = False
    in_core: bool = False
    words: int = 0
    prose: float = 0


def _tokens(html: str) -> Iterator[_Token]:
    """Yield a token per tag: the preceding text, the tag name, whether it is an end tag, and its attributes."""
    pos = 0
    while tag := _MARKUP.search(html, pos):
        name = (tag["name"] or "").lower()
        is_end = bool(tag["end"])
        text, pos = html[pos : tag.start()], tag.end()
        if name in _RAW_TEXT_END_PATTERNS:
            if not is_end and not tag["attributes"].endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
            name = ""
        yield text, name, is_end, tag["attributes"] or ""
    yield html[pos:], "html", True, ""


def _described(name: str, attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, role, itemprop and id, and whether the element is hidden."""
    attr_values = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    # The id of a heading or an anchor usually just repeats its text.
    keyword_attrs = ["class", "role", "itemprop"] + ["id"] * (
        name not in _HEADINGS and name not in _INLINE
    )
    keyword_text = " ".join(attr_values.get(key, "") for key in keyword_attrs)
    keywords = {
        word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", keyword_text))
    }
    return keywords, "hidden" in attr_values or bool(
        _NOT_DISPLAYED.search(attr_values.get("style", ""))
    )


def _is_hidden_or_advert(name: str, attributes: str) -> bool:
    """Check if an inline element is hidden or an advert. Other keywords are unreliable: a ``comment`` may be code."""
    keywords, is_hidden = _described(name, attributes)
    return is_hidden or not keywords.isdisjoint(_ADVERT_WORDS)


def _drop_hidden_and_adverts(tokens: Iterator[_Token]) -> Iterator[_Token]:
    """Drop inline hidden or advert text without splitting its block. An unclosed element ends with its block."""
    skipped_tag, depth = "", 0
    for text, name, is_end, attributes in tokens:
        if not (depth and name == "br"):
            yield "" if depth else text, name, is_end, attributes
        if name in _VOID or not name or attributes.endswith("/"):
            continue
        if name not in _INLINE:
            depth = 0
        elif depth:
            depth += (name == skipped_tag) * (-1 if is_end else 1)
        elif attributes and not is_end and _is_hidden_or_advert(name, attributes):
            skipped_tag, depth = name, 1


def _classify_element(name: str, attributes: str, in_article: bool) -> int:
    if name in ("html", "body"):
        return UNMARKED
    keywords, is_hidden = _described(name, attributes)
    if is_hidden or name in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS:
        return FURNITURE
    if name == "article" or keywords & _ARTICLE_WORDS:
        return ARTICLE
    if not in_article and (name == "header" or "header" in keywords):
        return FURNITURE
    return MAIN_AREA if name == "main" or keywords & _MAIN_WORDS else UNMARKED


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, so truncate to eight, which already exceeds any code point.
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _normalize_whitespace(text: str) -> str:
    return _SPACES.sub(" ", text).strip(" ")


def _count_words(normalized_text: str) -> int:
    return normalized_text.count(" ") + 1 if normalized_text else 0


def _flatten(html: str) -> tuple[list[_Element], list[tuple[str, int, int, _Element]]]:
    """Return all elements, parents first, and each block's text, word count, link word count and innermost element."""
    current = _Element("", None)
    elements = [current]
    blocks = []
    chunks = []
    link_chunks = []
    in_link = False
    open_tags = Counter()
    for text, name, is_end, attributes in _drop_hidden_and_adverts(_tokens(html)):
        chunks.append(_decode_entities(text))
        if in_link:
            link_chunks.append(chunks[-1])
        if name == "a":
            in_link = not is_end and "href" in attributes.lower()
        elif name == "br":
            chunks.append(" ")
        elif name and name not in _INLINE:
            if n_words := _count_words(block := _normalize_whitespace("".join(chunks))):
                blocks.append(
                    (
                        block,
                        n_words,
                        min(
                            _count_words(_normalize_whitespace(" ".join(link_chunks))),
                            n_words,
                        ),
                        current,
                    )
                )
                current.words += n_words
                # An unclosed link that starts partway through a block ends with that block.
                in_link = in_link and len(link_chunks) == len(chunks)
            chunks, link_chunks = [], []
            has_implied_end = current.name == "p" or (
                name == current.name and name in _ENDED_BY_SIBLING
            )
            tag_to_close = name if is_end else current.name if has_implied_end else None
            while open_tags[tag_to_close]:
                open_tags[current.name] -= 1
                current, tag_to_close = current.parent, (
                    None if current.name == tag_to_close else tag_to_close
                )
            if not (is_end or name in _VOID or attributes.endswith("/")):
                marking = _classify_element(name, attributes, current.in_article)
                in_article = current.in_article or marking == ARTICLE
                current = _Element(
                    name,
                    current,
                    marking,
                    in_article,
                    holds_title=name in ("h1", "main"),
                )
                elements.append(current)
                open_tags[name] += 1
    return elements, blocks


def _propagate_markings(elements: list[_Element]) -> None:
    """Propagate markings down. Boilerplate with the title and most words is exempt, as a wrapper or unclosed tag."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.holds_title |= element.holds_title
    for element in descendants:
        is_wrapper = element.holds_title and 2 * element.words > root.words
        if element.parent.marking == FURNITURE or (
            element.marking == FURNITURE and not is_wrapper
        ):
            element.marking = FURNITURE
        else:
            element.marking = max(element.marking, element.parent.marking)


def _mark_content_root(elements: list[_Element]) -> _Element:
    """Mark and return the content root: the element with the most prose in or just below it, or its enclosing article."""
    for element in reversed(elements[1:]):
        if element.name in _PROSE:
            element.parent.prose, element.prose = (
                element.parent.prose + element.prose,
                0,
            )
        else:
            element.parent.prose += element.prose / 3
    content_root = max(
        elements,
        key=lambda element: (
            element.prose > 0 and element.marking == ARTICLE,
            element.prose,
        ),
    )
    while content_root.marking == ARTICLE == content_root.parent.marking:
        content_root = content_root.parent
    content_root.in_core = True
    for element in elements[1:]:
        element.in_core |= element.parent.in_core
    return content_root


def extract_text_blocks(html: str) -> list[Block]:
    """Return the text blocks in page order, with character references decoded and whitespace collapsed."""
    elements, blocks = _flatten(html)
    _propagate_markings(elements)
    for _, n_words, n_link_words, element in blocks:
        if element.marking != FURNITURE:
            # Treat an element that contains only one block as a paragraph, regardless of its tag.
            is_paragraph = (
                element.parent
                and element.words == n_words
                and element.marking == element.parent.marking
            )
            (element.parent if is_paragraph else element).prose += (
                n_words - n_link_words
            )
    content_root = _mark_content_root(elements)
    return [
        Block(
            text,
            n_words,
            n_link_words / n_words,
            element.name in _HEADINGS,
            element.marking,
            element.in_core,
            content_root.marking,
        )
        for text, n_words, n_link_words, element in blocks
    ]
