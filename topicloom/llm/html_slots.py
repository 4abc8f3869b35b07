"""Extract a page's article from its filled template slots.

The article body is the container whose direct paragraphs hold the largest share of the host's slot
text. The share is averaged over the host's pages, so a long sidebar on one page cannot outweigh a
short article. Reader comments score low because each is in a separate container.
"""

from collections import Counter
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field

from topicloom.llm.html_tokens import CLOSE, OPEN, PARAGRAPHS, ROOT, TEXT, Token

# A container's score is divided by this factor for each level between it and the title, and
# multiplied by it if the container is within an <article> element.
NEARNESS = 3
# An element with multiple blocks is a menu if less than this fraction of its text is outside links.
MENU_SHARE = 0.3


@dataclass(eq=False, slots=True)
class _Node:
    """An element or text block, with text statistics aggregated over its subtree."""

    token: Token
    parent: "_Node | None"
    children: list["_Node"] = field(default_factory=list)
    blocks: int = 0
    length: int = 0
    unlinked: int = 0
    has_title: bool = False
    has_twin: bool = False

    @property
    def tag(self) -> str | None:
        return self.token.value if self.token.kind == OPEN else None

    @property
    def is_paragraph(self) -> bool:
        """Whether the node is body text of its parent. Some sites use a div for each paragraph."""
        is_plain_div = self.tag == "div" and self.has_twin and self.blocks == 1
        return self.tag is None or self.tag in PARAGRAPHS or is_plain_div

    @property
    def is_menu(self) -> bool:
        return self.blocks > 1 and self.unlinked < MENU_SHARE * self.length


def article_text(
    tokens: list[Token], shares: dict[int, float], sitewide: Container[int] = ()
) -> str:
    """Return the article text, one block per line. ``shares`` is keyed by host template role.

    An article repeated on many otherwise different pages can be misclassified as template text.
    In that case, only the ``sitewide`` text, which appears on all of the host's pages, is removed.
    """
    # If all of a host's pages have the same text, template and content are indistinguishable.
    shares = shares if shares.get(ROOT) else {}
    article = _find_article_excluding(tokens, shares, shares)
    ambiguous_blocks = {
        token.value
        for token in tokens
        if token.kind == TEXT and token.role in shares and token.role not in sitewide
    }
    if ambiguous_blocks:
        fallback = _find_article_excluding(tokens, sitewide, {})
        blocks = list(_iter_text_blocks(fallback))
        dropped_chars = sum(len(block) for block in blocks if block in ambiguous_blocks)
        if 2 * dropped_chars > sum(map(len, blocks)) and _detect_article_signals(
            article
        ) < _detect_article_signals(fallback):
            article = fallback
    return "\n".join(_iter_text_blocks(article))


def _find_article_excluding(
    tokens: list[Token], roles: Container[int], shares: dict[int, float]
) -> list[_Node]:
    elements = _non_empty_elements(
        token for token in tokens if token.kind != TEXT or token.role not in roles
    )
    return _find_article_nodes(elements, shares) if elements else []


def _detect_article_signals(nodes: list[_Node]) -> set[str]:
    """Return the article signals present in the nodes: title, prose and ``<article>`` markup."""
    signals = {
        "title" if node.has_title else "prose" for node in nodes if not node.is_menu
    }
    return signals | {"markup" for node in nodes if node.parent.tag == "article"}


def _non_empty_elements(tokens: Iterable[Token]) -> list[_Node]:
    """Return the elements that contain text, in document order with the root first."""
    elements, parent = [], None
    for token in tokens:
        if token.kind == OPEN:
            parent = _Node(token, parent)
            elements.append(parent)
            continue
        if token.kind == CLOSE:
            node, parent = parent, parent.parent
            node.has_title |= node.tag == "h1"
            role_counts = Counter(child.token.role for child in node.children)
            for child in node.children:
                child.has_twin = role_counts[child.token.role] > 1
        else:
            node = _Node(
                token, parent, blocks=1, length=len(token.value), unlinked=token.chars
            )
        if parent and node.blocks:
            parent.children.append(node)
            parent.blocks += node.blocks
            parent.length += node.length
            parent.unlinked += node.unlinked
            parent.has_title |= node.has_title
    return [node for node in elements if node.blocks]


def _find_article_nodes(elements: list[_Node], shares: dict[int, float]) -> list[_Node]:
    """Return the children of the ``<article>`` enclosing the body, or else the title and body."""
    root, chars_by_role = elements[0], Counter()
    title_distance = {None: 0}
    enclosing_article = {None: None}
    for node in elements:
        chars_by_role[node.token.role] += node.unlinked
        title_distance[node] = (
            0 if node.has_title == root.has_title else title_distance[node.parent] + 1
        )
        enclosing_article[node] = (
            node if node.tag == "article" else enclosing_article[node.parent]
        )

    def score_node(node: _Node) -> float:
        role_chars = chars_by_role[node.token.role]
        share = shares.get(node.token.role, role_chars / (root.unlinked or 1))
        paragraph_chars = sum(
            child.unlinked for child in node.children if child.is_paragraph
        )
        # Sections with the same role belong to one text; other containers split the role's share.
        total_chars = node.unlinked if node.tag == "section" else role_chars
        return (
            share
            * paragraph_chars
            / (total_chars or 1)
            * NEARNESS ** (bool(enclosing_article[node]) - title_distance[node])
        )

    def has_prose(node: _Node) -> bool:
        return any(
            child.is_paragraph and not child.has_title for child in node.children
        )

    containers = (node for node in elements if not node.is_paragraph)
    body = max(
        containers,
        key=lambda node: (
            has_prose(node) or node is enclosing_article[node],
            score_node(node),
        ),
    )
    if enclosing_article[body]:
        return enclosing_article[body].children
    if (
        body.has_twin
        and not body.has_title
        and body.tag != "td"
        and body.parent is not root
    ):
        is_content = [
            node.token.role == body.token.role for node in body.parent.children
        ]
        body = body.parent
    else:
        is_content = [
            node.tag in ("header", "table") and body is not root
            for node in body.children
        ]
    # Containers before the first paragraph and after the last are page boilerplate.
    indices = [
        i for i, node in enumerate(body.children) if is_content[i] or node.is_paragraph
    ]
    content = body.children[indices[0] : indices[-1] + 1]
    return (
        content
        if any(node.has_title for node in content)
        else _find_heading(content[0]) + content
    )


def _find_heading(current: _Node) -> list[_Node]:
    """Return the last title before a node, with the paragraphs that directly follow that title."""
    while current.parent:
        preceding = current.parent.children[: current.parent.children.index(current)]
        while title_indices := [
            i for i, node in enumerate(preceding) if node.has_title
        ]:
            title, *following = preceding[title_indices[-1] :]
            if title.tag == "h1":
                return [title, *(node for node in following if node.is_paragraph)]
            preceding = title.children
        current = current.parent
    return []


def _iter_text_blocks(nodes: list[_Node]) -> Iterator[str]:
    stack = nodes[::-1]
    while stack:
        node = stack.pop()
        if node.tag is None:
            yield node.token.value
        elif not node.is_menu:
            stack += reversed(node.children)
