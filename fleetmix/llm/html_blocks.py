"""Split a web page into flat text blocks and compute numeric features for each block.

The parser tolerates malformed HTML: unclosed elements are closed with their parent, and unmatched
end tags are ignored. It tracks only the stack of open elements and never builds a DOM tree.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "after_title",
    "setting",
)

# HTML element categories.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Keywords in class, id and role attributes that identify page sections.
_BOILERPLATE_NAME_RE = re.compile(
    r"\b(ads?|advert\w*|adsense|adsbygoogle|alert|aside|banner|breadcrumbs?|comments?|commentlist"
    r"|complementary|consent|contentinfo|cookie\w*|copyright|dialog|disclaimer|discussion|foot"
    r"|footer|gdpr|legal|login|masthead|menu\w*|modal|nav|navbar|navigation|newsletter|notices?"
    r"|pager|pagination|popup|promo\w*|recommend\w*|related|repl(y|ies)|share|sharing|side|sidebar"
    r"|signup|social|sponsor\w*|subscribe|toolbar|topbar|widgets?)\b"
)
_HEADER_NAME_RE = re.compile(r"\b(head|header)\b")
_CONTENT_NAME_RE = re.compile(r"\b(article|content|entry|main|post|story)\b")
_NAMED_CONTENT, _MAIN, _ARTICLE = 1, 2, 3

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHARREF_RE = re.compile(r"&#0*+\d{8,}+;?|(?<=&#)0+(?=\d)")


@dataclass(slots=True)
class _Furniture:
    """A candidate boilerplate element, which may turn out to be a wrapper around the article."""

    outer: "_Furniture | None"
    words: int = 0
    holds_title: bool = False
    is_confirmed: bool = False


class _ElementContext(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    hidden: bool = False
    in_link: bool = False
    heading: int = 0
    content: int = 0
    furniture: _Furniture | None = None


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    context: _ElementContext


def describe_blocks(html: str | None) -> tuple[list[str], list[tuple]]:
    """Return the text and `FEATURES` of each block, in document order.

    `heading` is the heading level, or 0 for other blocks. `setting` is -1 in boilerplate or outside
    the marked-up article, 1 inside the article, and 0 if the page has no article markup.
    """
    parser = _BlockParser()
    parser.scan(html or "")
    blocks = parser.blocks
    _confirm_boilerplate(parser.furniture, sum(block.words for block in blocks))
    title_index, settings = _locate_article([block.context for block in blocks])

    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    features = [
        (
            *padded_stats[i + 1],
            *padded_stats[i],
            *padded_stats[i + 2],
            block.context.heading,
            i >= title_index,
            settings.get(i, -1),
        )
        for i, block in enumerate(blocks)
    ]
    return [block.text for block in blocks], features


def _locate_article(contexts: list[_ElementContext]) -> tuple[int, dict[int, int]]:
    """Return the title's block index and a map of block index to `setting`, omitting -1 values.

    The title may be outside the article element.
    """
    candidates = {
        i: c
        for i, c in enumerate(contexts)
        if not (c.furniture and c.furniture.is_confirmed)
    }
    max_rank = max((context.content for context in candidates.values()), default=0)
    article_indices = [
        i for i, context in candidates.items() if context.content == max_rank
    ]
    title_indices = [
        i for i in (*article_indices, *candidates) if candidates[i].heading == 1
    ][:1]
    return min(title_indices, default=0), dict.fromkeys(
        article_indices + title_indices, min(max_rank, 1)
    )


def _confirm_boilerplate(elements: list[_Furniture], page_word_count: int) -> None:
    """Mark candidate elements as boilerplate, except for article wrappers.

    An element containing the title and most of the page's words is a wrapper regardless of its name.
    """
    for element in reversed(elements):
        if element.outer:
            element.outer.words += element.words
            element.outer.holds_title |= element.holds_title
    for element in elements:
        is_wrapper = element.holds_title and 2 * element.words > page_word_count
        element.is_confirmed = not is_wrapper or bool(
            element.outer and element.outer.is_confirmed
        )


@dataclass
class _BlockParser:
    blocks: list[_Block] = field(default_factory=list)
    furniture: list[_Furniture] = field(default_factory=list)
    _stack: list[_ElementContext] = field(default_factory=lambda: [_ElementContext()])
    _open: Counter = field(default_factory=Counter)
    _parts: list[str] = field(default_factory=list)
    _linked_words: int = 0
    _after_break: bool = False

    def scan(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_RE.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, raw_attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            else:
                self._start(tag, raw_attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        context = self._stack[-1]
        if not context.hidden:
            text = _unescape_html(raw_text)
            self._parts.append(text)
            self._after_break &= text.isspace()
            if context.in_link:
                self._linked_words += len(text.split())

    def _start(self, tag: str, raw_attributes: str) -> None:
        """Handle a start tag. A single `<br>` is whitespace; two in a row end the block."""
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._stack[-1].hidden
        ):
            self._end("p")
        if self._stack[-1].tag == tag and (
            tag == "p" or tag in _IMPLICITLY_CLOSED_TAGS
        ):
            self._end(tag)
        if tag not in _VOID_TAGS and not (
            tag not in _INLINE_TAGS and raw_attributes.endswith("/")
        ):
            self._stack.append(self._enter(tag, raw_attributes))
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._stack[-1].hidden:
            self._end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if closed_tag not in _INLINE_TAGS and not self._stack[-1].hidden:
                self._end_block()
            self._stack.pop()
            self._open[closed_tag] -= 1

    def _enter(self, tag: str, raw_attributes: str) -> _ElementContext:
        _, hidden, in_link, heading, content_rank, boilerplate = self._stack[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        hidden |= tag in _NON_TEXT_TAGS or "hidden" in attributes
        hidden |= "style" in attributes and bool(
            _HIDDEN_STYLE_RE.search(attributes["style"])
        )
        in_link |= tag == "a" and "href" in attributes
        if tag not in _INLINE_TAGS and tag not in ("html", "head", "body"):
            name_tokens = (
                _extract_name_tokens(attributes)
                if attributes and tag not in _HEADING_LEVELS
                else ""
            )
            is_header = tag == "header" or _HEADER_NAME_RE.search(name_tokens)
            if (
                tag in _BOILERPLATE_TAGS
                or _BOILERPLATE_NAME_RE.search(name_tokens)
                or (is_header and not content_rank)
            ):
                boilerplate = _Furniture(boilerplate)
                self.furniture.append(boilerplate)
            content_rank = max(content_rank, _content_rank(tag, name_tokens))
            heading = _HEADING_LEVELS.get(tag, 0)
            if boilerplate and (
                tag == "main" or tag == "h1" and not self._open["header"] > content_rank
            ):
                boilerplate.holds_title = True
        return _ElementContext(tag, hidden, in_link, heading, content_rank, boilerplate)

    def _end_block(self) -> None:
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            context = self._stack[-1]
            link_density = min(self._linked_words / len(words), 1.0)
            self.blocks.append(
                _Block(" ".join(words), len(words), link_density, context)
            )
            if context.furniture:
                context.furniture.words += len(words)
        self._parts, self._linked_words = [], 0


def _extract_name_tokens(attributes: dict[str, str]) -> str:
    """Return the lowercase, space-separated tokens of an element's class, id and role."""
    raw_names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return " ".join(_NAME_PART_RE.findall(raw_names)).lower()


def _content_rank(tag: str, name_tokens: str) -> int:
    if tag in ("article", "main"):
        return _ARTICLE if tag == "article" else _MAIN
    return _NAMED_CONTENT if _CONTENT_NAME_RE.search(name_tokens) else 0


def _unescape_html(raw_text: str) -> str:
    """Decode HTML character references.

    Overlong numeric references are shortened first, because Python refuses to parse integers with
    thousands of digits.
    """
    if "&#" in raw_text:
        raw_text = _OVERLONG_CHARREF_RE.sub(
            lambda m: "�" if m[0][0] == "&" else "", raw_text
        )
    return unescape(raw_text)
