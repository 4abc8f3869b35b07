"""Tests for template inference from occurrence vectors and boilerplate-free article extraction."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up import page, prose
from topicloom.llm.html_slots import article_text
from topicloom.llm.html_templates import (
    _place_classes,
    infer_templates,
    extract_articles,
)
from topicloom.llm.html_tokens import TEXT, tokenise
from topicloom.operators import scaling

TAGS = "div p h1 ul li table td article section nav form a br script".split()
FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    *"abcde <&>",
    "<!--",
]


@pytest.fixture
def articles(spark):
    def extract(htmls: list[str], urls: list[str] | None = None) -> list[str]:
        urls = urls or [f"https://Site.example:80/{i}" for i in range(len(htmls))]
        pages = spark.createDataFrame(
            zip(range(len(htmls)), urls, htmls), ["id", "url", "html"]
        )
        return [
            row.text
            for row in sorted(extract_articles(pages, infer_templates(pages)).collect())
        ]

    return extract


def make_paragraphs(seed: int) -> list[str]:
    return [prose(100 * seed + i, 40) for i in range(seed % 4 + 2)]


def make_non_semantic_page(page_id: int, blocks: list[str]) -> str:
    """Build a page with no semantic markup, so extraction must rely on the host's other pages."""
    return (
        f"<div class=a>Welcome here</div><div class=b><div class=c>{prose(-page_id, 12)}</div>"
        f"<div class=d><h2>Story {page_id}</h2>{''.join(f'<p>{block}</p>' for block in blocks)}"
        "<p>Tell your friends.</p><div class=e>Printed on recycled bits</div></div></div>"
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["shuffled", "broadcast"])
def test_template_removes_boilerplate_from_non_semantic_html(
    articles, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(scaling, "BROADCAST_ROWS", broadcast_rows)
    bodies = [
        make_paragraphs(i) + ["A line that many stories quote."] * (i % 2)
        for i in range(12)
    ]
    bodies.append(["Brief."])
    expected = ["\n".join([f"Story {i}", *body]) for i, body in enumerate(bodies)]
    assert (
        articles([make_non_semantic_page(i, body) for i, body in enumerate(bodies)])
        == expected
    )


def test_keeps_article_duplicated_on_all_host_pages(articles):
    assert (
        articles([page(i, "<h1>Same</h1><p>story") for i in range(6)])
        == ["Same\nstory"] * 6
    )


@pytest.mark.parametrize(
    "teaser", ["", "<div class=c>Seen {} times</div>"], ids=["exact", "near"]
)
def test_keeps_article_duplicated_on_a_third_of_host_pages(articles, teaser):
    body = make_paragraphs(99)
    duplicate_page = (
        f"<div class=a>Welcome here</div>{teaser}<article class='post category-foo'>"
        f"<h1>Copied</h1>{''.join(f'<p>{block}</p>' for block in body)}</article>"
    )
    other_pages = [make_non_semantic_page(i, make_paragraphs(i)) for i in range(8)]
    extracted = articles([*map(duplicate_page.format, range(4)), *other_pages])
    assert extracted[:4] == ["\n".join(["Copied", *body])] * 4
    assert extracted[4:] == [
        "\n".join([f"Story {i}", *make_paragraphs(i)]) for i in range(8)
    ]


def test_extracts_articles_from_single_page_hosts(articles):
    long_text = prose(1, 50_000)
    cases = {
        page(
            1, "<H1>A &amp;lt; b&#x1F600;</H1><p>x<b>y</b>\n&nbsp; z<br>w<p><p>1 < 2"
        ): ("A &lt; b😀\nxy z\nw\n1 < 2"),
        page(
            2,
            "<header><h1>T</h1></header><div><p>a<aside>no</aside><ul><li>b<li>c</div>",
        ): ("T\na\nb\nc"),
        page(
            3,
            "<p>a <span class=ad>no <span>no</span> no</span><a href='>'>b</a><form>no",
        ): "a b",
        page(4, "<p>a<!-- <p>no --><style>p{}</style>b &#" + "9" * 5000 + ";"): "ab �",
        page(5, ""): "",
        page(6, f"<p>{long_text}"): long_text,
        "<form><div class=sidebar-left><h1>T</h1><p>a<p>b</div><div id=sideBar></div>": "T\na\nb",
        "<article><p>cut off <a href='": "cut off",
        "<div class=has-ads><div id=main-header>no</div><div class=post><header><h2>T</h2></header>"
        "<p>a b<p hidden>no<p style='display: none'>no": "T\na b",
        "just text": "just text",
        "<div>" * 20_000 + "deep": "deep",
    }
    urls = [f"http://h{i}.example" for i in range(len(cases))]
    assert articles(list(cases), urls) == list(cases.values())


@pytest.mark.parametrize(
    "layout",
    [
        "{menu}<div><div>{side}</div><div><h1>T</h1>{story}</div><div>{replies}</div></div>",
        "<div class=a><h1>T</h1></div><div class=b>{side}</div><div class=c>{story}</div>{replies}",
        "<div>{menu}<h1>T</h1>{story}{menu}<div class=z><h3>Replies</h3>{replies}</div></div>",
        "<table><tr><td>{menu}{side}<td><h1>T</h1>{lines}<td>{replies}</table>",
        "<div class=a><h1>T</h1><div class=b>{boxes}</div></div><div class=c>{side}</div>",
        "<div class=a><h1>T</h1>{sections}</div><div class=c>{side}</div>",
        "<article><h1>T</h1>{story}{menu}</article><div><article>{side}</article></div>",
    ],
)
def test_extracts_article_from_non_semantic_layouts(layout):
    body = make_paragraphs(2)
    parts = {
        "menu": "<ul><li><a href=/>Home</a><li><a href=/b>About this site</a></ul>",
        "side": f"<p>{prose(7, 60)}</p><p>{prose(8, 60)}</p>",
        "replies": "".join(
            f"<div class=r><b>u{i}</b><p>{prose(i, 50)}</div>" for i in range(9)
        ),
        "story": "".join(f"<p>{block}</p>" for block in body),
        "lines": "<br><br>".join(body),
        "boxes": "".join(f"<div>{block}</div>" for block in body),
        "sections": "<section><p>{}<p>{}</section><section><p>{}<p>{}</section>".format(
            *body
        ),
    }
    assert article_text(tokenise(layout.format(**parts)), {}).split("\n") == [
        "T",
        *body,
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_arbitrary_markup_yields_subsequence_of_text_blocks(fragments):
    tokens = tokenise("".join(fragments))
    blocks = (token.value for token in tokens if token.kind == TEXT)
    assert sum(token.kind for token in tokens) == 0
    assert all(line in blocks for line in article_text(tokens, {}).splitlines())


def test_same_text_at_different_dom_paths_has_different_roles():
    roles = [
        tok.role for tok in tokenise("<p>a</p><div><p>a</div><p>a") if tok.kind == TEXT
    ]
    assert roles[0] == roles[2] != roles[1]


def test_interleaved_or_reordered_classes_are_invalid():
    def get_slots(roles: list[int]) -> dict:
        placements = _place_classes(
            [TEXT] * len(roles), roles, roles, {role: role // 10 for role in roles}
        )
        return {
            class_id: slot
            for _, class_id, order, slot, _ in placements
            if order is not None
        }

    assert get_slots([10, 11, 20, 21, 20, 21, 12]) == {1: None, 2: 11}
    assert get_slots([10, 20, 11, 21, 12]) == {1: None}
    assert get_slots([10, 20, 21, 21, 20, 11]) == {1: None}
