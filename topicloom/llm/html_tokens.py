"""Tokenise HTML into a flat sequence of block start tags, block end tags and text blocks.

A token's ``role`` is a hash of its path from the root, so identical markup or text at different
paths yields different tokens. Inline elements only contribute their text to the enclosing block.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

OPEN, TEXT, CLOSE = 1, 0, -1
# Role of the synthetic root element that wraps the whole page.
ROOT = 0

# Block elements: paragraphs hold body text, and containers hold other blocks.
PARAGRAPHS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote address figure figcaption caption summary"
    " ul ol li dl dt dd".split()
)
_CONTAINERS = frozenset(
    "div section article main header footer nav aside form fieldset details dialog menu center"
    " hgroup table thead tbody tfoot tr td th".split()
)
_BLOCKS = PARAGRAPHS | _CONTAINERS
_BREAKS = frozenset(["br", "hr"])
# Void elements, and elements whose tags are optional in HTML.
_IGNORED = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Boilerplate is identified by its tag, or by a word in its class, id or role attribute.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar"
    " navigation menu breadcrumb breadcrumbs pagination sidebar complementary widget related footer"
    " contentinfo masthead cookie cookies consent notice newsletter subscribe signup popup modal"
    " share social comment comments reply replies".split()
)
# Tags and attribute words that mark an article. A header inside one is not a page header.
_ARTICLE_WORDS = frozenset("article main post entry story".split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Truncates numeric character references: eight digits already exceed the Unicode range, and Python
# rejects integer strings with thousands of digits.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Treat a name like ``has-sidebar`` as one word: it is a layout modifier, not a sidebar.
_NAME_WORD = re.compile(r"(?:has|with|no)[-_][a-z]+|[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""display\s*:\s*none|\shidden(?:=|\s*$|\s+[\w-]+=)""", re.IGNORECASE
)


class Token(NamedTuple):
    """``value`` is an element's tag or a block's text; ``chars`` counts non-link characters."""

    kind: int
    role: int
    value: str
    chars: int = 0


@dataclass(slots=True)
class _Element:
    tag: str
    role: int
    first_token: int
    is_furniture: bool
    in_article: bool
    titles_before: int


def tokenise(html: str) -> list[Token]:
    """Return a page's balanced tokens under one root. Boilerplate keeps its tags but no text."""
    tokeniser, offset = _Tokeniser(), 0
    for markup in _MARKUP.finditer(html):
        tokeniser.text(html[offset : markup.start()])
        offset = markup.end()
        _, is_end, tag, attributes = markup.groups()
        if tag and is_end:
            tokeniser.end(tag.lower())
        elif tag:
            tokeniser.start(tag.lower(), attributes)
    tokeniser.text(html[offset:])
    tokeniser.close("")
    return tokeniser.tokens


def _hash_role(parent_role: int, name: str) -> int:
    return xxhash.xxh3_64_intdigest(name, parent_role) >> 1


class _Tokeniser:
    def __init__(self):
        self.tokens = [Token(OPEN, ROOT, "")]
        self._stack = [_Element("", ROOT, 0, False, False, 0)]
        self._open = Counter([""])
        self._parts: list[str] = []
        self._chars = self._titles = 0
        self._in_link = False
        # Stack of identical tags that must close before the current inline boilerplate ends.
        self._muted: list[str] = []

    def text(self, raw: str) -> None:
        if raw and not self._muted:
            self._parts.append(
                unescape(_LONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._chars += 0 if self._in_link else len(raw.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED:
            return
        if tag in _BREAKS:
            return self._end_block()
        names = (
            _NAME_WORD.findall(" ".join(_NAME_ATTRIBUTE.findall(attributes)))
            if attributes
            else []
        )
        names = [name.lower() for name in names]
        is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
            names
        )
        is_boilerplate |= bool(attributes and _HIDDEN.search(attributes))
        if tag not in _BLOCKS:
            self._in_link |= tag == "a"
            if (tag in self._muted if self._muted else is_boilerplate) and attributes[
                -1:
            ] != "/":
                self._muted.append(tag)
            return
        self._end_block()
        self._muted.clear()
        while self._stack[-1].tag == "p" or self._stack[
            -1
        ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.close(self._stack[-1].tag)
        parent, words = self._stack[-1], {tag, *names}
        is_header = "header" in words
        in_article = parent.in_article or bool(
            _ARTICLE_WORDS & (words - {"main"} if is_header else words)
        )
        is_boilerplate |= tag == "form" or (is_header and not in_article)
        role = _hash_role(parent.role, " ".join(["<", tag, *names]))
        token_index = len(self.tokens)
        self._stack.append(
            _Element(tag, role, token_index, is_boilerplate, in_article, self._titles)
        )
        self._open[tag] += 1
        self._titles += tag == "h1"
        self.tokens.append(Token(OPEN, role, tag))

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in self._muted:
            self._muted.pop()
        elif self._open[tag]:
            self.close(tag)
        elif tag in ("p", "br"):
            self._end_block()

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        self._end_block()
        self._muted.clear()
        self._in_link = False
        while True:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.is_furniture and not self._wraps_the_article(element):
                subtree = self.tokens[element.first_token :]
                self.tokens[element.first_token :] = [
                    token for token in subtree if token.kind != TEXT
                ]
            self.tokens.append(Token(CLOSE, ~element.role, element.tag))
            if element.tag == tag:
                return

    def _wraps_the_article(self, element: _Element) -> bool:
        """Return whether an element flagged as boilerplate actually contains the article.

        Some sites put the title and all text in a form, or in a class like ``sidebar-left``.
        """
        if element.tag in _BOILERPLATE_TAGS or self._titles == element.titles_before:
            return False
        subtree = self.tokens[element.first_token :]
        tag_counts = Counter(token.value for token in subtree if token.kind == OPEN)
        return bool(tag_counts["article"] or tag_counts["main"]) or tag_counts["p"] > 1

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.tokens.append(
                Token(TEXT, _hash_role(self._stack[-1].role, text), text, self._chars)
            )
        self._parts, self._chars = [], 0
