"""Parse entries from HTML listing pages.

Spark's XPath functions require well-formed XML, which crawled pages are not, so this is the only
step that processes rows in Python. It only extracts raw strings; the rules that interpret them are
column expressions in :mod:`topicloom.functions.entries`.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import udf

ENTRY_FIELDS = (
    "fullname",
    "title",
    "href",
    "author",
    "comments_href",
    "time_attr",
    "entry_text",
)

# The forum's CSS classes for an entry, the links inside it, and the next-page button.
ENTRY_CLASS = "thing"
LINK_CLASSES = ("title", "author", "comments")
PAGER_CLASS = "next-button"

# HTML elements that never have content or an end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches one tag, comment, script or style. Unterminated markup consumes the rest of the page
# instead of failing to match, which keeps the scan linear even on malformed HTML.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""(<(?:
        (?i:script)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?i:script)(?=[\s/>])[^>]*+>?|\Z)
      | (?i:style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?i:style)(?=[\s/>])[^>]*+>?|\Z)
      | [a-zA-Z]{_ATTRIBUTES}>?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(
    r"<(/?)(?!script[\s/>]|style[\s/>])([a-z][^\s/>]*+)(.*)>", re.I | re.S | re.A
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def parse_listing(html: Column, fields: Sequence[str] = ENTRY_FIELDS) -> Column:
    """Parse a page into a struct of ``entries``, in document order, and the pager's ``next_href``.

    Only the requested ``fields`` are extracted. Extracting text from unclosed entries is expensive.
    """
    entry_schema = ", ".join(f"{name}: string" for name in fields)
    listing_schema = f"entries array<struct<{entry_schema}>>, next_href string"

    def scan_pages(page: bytes | None) -> tuple[list[tuple], str | None]:
        return parse_page((page or b"").decode(errors="replace"), fields)

    # A regular Python UDF receives 100 pages per batch. An Arrow batch would hold 10,000, along
    # with all their entries. Marking it nondeterministic stops the optimiser duplicating the call.
    scan_udf = udf(scan_pages, listing_schema, useArrow=False).asNondeterministic()
    # Cast to binary so that a page truncated mid-character can still be decoded.
    return scan_udf(html.cast("binary"))


class _Tag(NamedTuple):
    """A parsed tag: whether it opens or closes an element, and its roles in a listing."""

    name: str = ""
    opens: bool = False
    closes: bool = False
    roles: Sequence[str] = ()
    attributes: dict[str, str] | None = None


@dataclass(slots=True)
class _Element:
    """An element with a role, its span of text nodes, and its first descendant for each role."""

    tag: _Tag
    start: int
    end: int | None = None
    parts: dict = field(default_factory=dict)


def parse_page(
    html: str, fields: Sequence[str] = ENTRY_FIELDS
) -> tuple[list[tuple], str | None]:
    """Return the values of ``fields`` for each entry on a page, and the next-page link."""
    segments = _MARKUP.split(html)
    texts = [_decode_entities(text) if "&" in text else text for text in segments[::2]]
    containers = _parse_containers(segments[1::2])
    entries = [
        _extract_fields(elem, texts, fields)
        for elem in containers
        if "entry" in elem.tag.roles
    ]
    links = [
        pager.parts.get("link") for pager in containers if "pager" in pager.tag.roles
    ]
    return entries, _get_attribute(next(filter(None, links), None), "href")


def _parse_containers(markup: list[str]) -> list[_Element]:
    """Return a page's entry and pager elements in document order, with ``parts`` populated.

    An end tag also closes any unclosed descendants. Unmatched end tags are ignored.
    """
    tags = {source: _parse_tag(source) for source in set(markup)}
    containers, open_containers = [], []
    stack, depth = [], defaultdict(int)
    for position, tag in enumerate(map(tags.get, markup), 1):
        name, opens, closes, roles, _ = tag
        if opens:
            element = _Element(tag, position) if roles else None
            stack.append((name, element))
            depth[name] += 1
            for role in roles:
                if role in ("entry", "pager"):
                    containers.append(element)
                    open_containers.append(element)
                else:
                    for container in reversed(open_containers):
                        if container.parts.setdefault(role, element) is not element:
                            break
        while closes and depth[name]:
            closed_name, element = stack.pop()
            depth[closed_name] -= 1
            closes = closed_name != name
            if element:
                element.end = position
                if open_containers and open_containers[-1] is element:
                    open_containers.pop()
    return containers


def _parse_tag(source: str) -> _Tag:
    match = _TAG.fullmatch(source)
    if match is None or (name := match[2].lower()) in _VOID_TAGS:
        return _Tag()
    if match[1]:
        return _Tag(name, closes=True)
    raw_attrs = _ATTRIBUTE.findall(match[3])
    attributes = {
        key.lower(): _decode_entities(double or single or bare)
        for key, double, single, bare in raw_attrs
    }
    # A trailing slash makes the tag self-closing, unless it is part of an unquoted value.
    closes = source[-2] == "/" and raw_attrs == _ATTRIBUTE.findall(match[3][:-1])
    return _Tag(
        name,
        True,
        closes,
        _get_tag_roles(name, attributes.get("class", "").split()),
        attributes,
    )


def _get_tag_roles(name: str, classes: list[str]) -> Sequence[str]:
    if name == "a":
        return ["link", *[role for role in classes if role in LINK_CLASSES]]
    if name == "div" and ENTRY_CLASS in classes:
        return ["entry"]
    if name == "span" and PAGER_CLASS in classes:
        return ["pager"]
    return ["time"] if name == "time" else []


def _decode_entities(text: str) -> str:
    """Decode HTML entities, or return the text as is if one exceeds Python's int digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return text


def _get_attribute(element: _Element | None, name: str) -> str | None:
    return element and element.tag.attributes.get(name)


def _text(element: _Element | None, texts: list[str], separator: str) -> str | None:
    return element and " ".join(
        separator.join(texts[element.start : element.end]).split()
    )


def _extract_fields(entry: _Element, texts: list[str], fields: Sequence[str]) -> tuple:
    return tuple([_READERS[name](entry, texts) for name in fields])


_READERS = {
    "fullname": lambda entry, _: _get_attribute(entry, "data-fullname"),
    "title": lambda entry, texts: _text(entry.parts.get("title"), texts, ""),
    "href": lambda entry, _: _get_attribute(entry.parts.get("title"), "href"),
    "author": lambda entry, texts: _text(entry.parts.get("author"), texts, ""),
    "comments_href": lambda entry, _: _get_attribute(
        entry.parts.get("comments"), "href"
    ),
    "time_attr": lambda entry, _: _get_attribute(entry.parts.get("time"), "datetime"),
    "entry_text": lambda entry, texts: _text(entry, texts, " "),
}
