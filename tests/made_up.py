"""Small test tables of edge-case rows. All names, texts and malformed pages are synthetic."""

import json
import random
from datetime import datetime, timedelta
from functools import cache
from html import escape
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from topicloom.sources import tables
from topicloom.sources.tables import TableSpec

START = datetime(2024, 3, 4)
DIMS = {"tfidf_svd_v1": 24, "tfidf_svd_v2": 128, "tfidf_svd_v3": 64}
BOARDS = ["desk", "Desk", "lab", "éclair"]
TOPICS = [
    [f"{stem}{i}" for i in range(14)] for stem in "ab cd ef gh ïj кл μν o_".split()
]
EDGE_CASE_TEXTS = [
    " \u00a0\u2003",
    "🔥 ! a b",
    "THE and OF",
    "unheard words only",
    "AB0-ab1 ab2's ca\u0301fe² ケソ \U0001d4b3\U0001d4b4 ａｂ",
    "<b>ab0</b> httpd http HTTP://x.example 1 < 2 and\n3 > 2 &amp;\x1c\x85cd1\u200b",
    " ".join(["ef1 ef2"] * 400),
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10T02:30:00",
    "2024-03-04T23:30:00.250-08:00",
    "2024-03-04T01:00:00+05:30",
    "2024-03-04T01:00Z",
    "2024-02-29",
    "2023-02-29T00:00:00Z",
    "2024-03-04T25:61:00Z",
    "yesterday",
    "",
]
EDGE_CASE_ENTRIES = [
    '<div class="thing" data-fullname="t3_"><a class="comments" href="/comments/lost/">1</a></div>',
    '<div class="thing" data-fullname="t1_x"><a class="comments" href="/comments/n2/">1</a></div>',
    '<div class="thing promoted" data-fullname="t3_bare"><img alt="advertisement"></div>',
    "<DIV CLASS='link  thing' DATA-FULLNAME=t3_caps><A HREF=/r/a/ CLASS=title>A&nbsp;B</A></DIV>",
    '<div class="thing" data-fullname="t3_in"><a class="title">State-<i>spons</i>ored</a></div>',
    '<div class="thing" data-fullname="t3_out"><p><a class="title">unclosed</p>by <time>now</time>'
    '<div class="thing" data-fullname="t3_nest"><a class="author">Promoted</a></div></div></b>',
    '<!-- <div class="thing" data-fullname="t3_no"> --><div class="something">sponsored</div>',
    '<div class="thing"><a class="title" href="x.PNG">Sponsored advertisement</a></div>',
]
INPUT_TABLES = [
    table for table in vars(tables).values() if isinstance(table, TableSpec)
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def write_rows(path: Path, table: TableSpec, rows: list[dict]) -> str:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    columns = (column.split() for column in table.schema.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table to Parquet. Tables missing from `rows_by_table` are written empty."""
    for table in INPUT_TABLES:
        write_rows(
            output_dir / f"{table.name}.parquet",
            table,
            rows_by_table.get(table.name, []),
        )
    return str(output_dir)


@cache
def odd_tables() -> dict[str, list[dict]]:
    """Generate all input tables, covering nulls, duplicates, ties, malformed text and hot keys."""
    rng = random.Random(7)
    posts = _make_posts(rng)
    return {
        "posts": posts,
        "post_updates": _with_duplicates(rng, _make_updates(rng)),
        "crawl_runs": _make_crawl_runs(),
        "listing_pages": _with_duplicates(rng, _make_pages(rng)),
        "post_embeddings": _make_embeddings(posts),
        "cluster_labels": _make_labels(rng, posts),
        "questions": _with_duplicates(rng, _make_search_queries(rng)),
        "model_terms": _make_models(),
        "cluster_topics": _make_keywords(),
        "stop_words": [{"word": word} for word in ("the", "and", "of")],
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(
                [None, "", *EDGE_CASE_TEXTS, *(_text(rng, 40) for _ in range(90))]
            )
        ],
        "benchmark": [
            {"item_id": item_id, "text": text}
            for item_id, text in enumerate(
                [None, "", *EDGE_CASE_TEXTS, "ab1 ab2", "ab1 ab2"]
            )
        ],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * 5
    return rng.sample(rows, len(rows))


def _text(rng: random.Random, num_words: int = 6, topic: int | None = None) -> str:
    words = rng.choices(
        rng.choice(TOPICS) if topic is None else TOPICS[topic], k=num_words
    )
    return " ".join(["The", *words, *["Cyber"] * (rng.random() < 0.9)])


def _random_timestamp(rng: random.Random, days: int = 28) -> datetime:
    return START + timedelta(minutes=30 * rng.randrange(48 * days))


def _make_posts(rng: random.Random) -> list[dict]:
    posts = []
    for i in range(360):
        topic = rng.randrange(len(TOPICS))
        title = (
            _text(rng, topic=topic)
            if i % 12
            else EDGE_CASE_TEXTS[i // 12 % len(EDGE_CASE_TEXTS)]
        )
        # Cluster 6 stays empty and cluster 7 gets a single post.
        cluster_id = (
            rng.choice([min(topic, 5)] * 10 + [None, None, 0, 11, -1]) if i != 50 else 7
        )
        posts.append(
            {
                "id": 2**40 + 7 * i,
                "post_id": f"p{i}",
                "board": rng.choice(BOARDS),
                "title": rng.choice([title] * 9 + [None]),
                "body": rng.choice(
                    [""] * 6 + [None, "<p>see</p> https://x.example/a cd2"]
                ),
                "clean_text": rng.choice([title] * 14 + [None, ""]),
                "author_masked": rng.choice(["user_000001", "user_unknown", None]),
                "created_at": rng.choice(
                    [_random_timestamp(rng)] * 8 + [None, START + timedelta(days=40)]
                ),
                "post_url": rng.choice(
                    ["", None, "a.JPG", "a.jpg\n", "https://i.pics.example/a"]
                ),
                "is_ad": rng.choice([False] * 12 + [None, True]),
                "cluster_id": cluster_id,
                "topic": topic,
            }
        )
    return posts


def _make_topic_vector(topic: int, dim: int, rng: np.random.Generator) -> np.ndarray:
    vector = rng.normal(0, 0.5 / dim**0.5, dim)
    vector[topic] += 1 + topic / 10
    vector[-1] += 0.5
    return vector / np.linalg.norm(vector)


def _make_embeddings(posts: list[dict]) -> list[dict]:
    rng = np.random.default_rng(7)
    json_vectors = [
        json.dumps(_make_topic_vector(post["topic"], 128, rng).round(4).tolist())
        for post in posts
    ]
    valid_json = json_vectors[0]
    tail = valid_json[valid_json.index(",") :]
    malformed = [
        None,
        "",
        "[]",
        "{}",
        "1",
        valid_json[:-1],
        valid_json + "]",
        valid_json + " x",
        "[1, 2]",
        "[[1]]",
    ]
    malformed += [
        f"[{first}{tail}"
        for first in ("NaN", "-Infinity", "null", "1e999", '"1"', "true")
    ]
    edge_cases = [
        f" {valid_json}\n",
        f"[3E+0{tail}",
        json.dumps([0] * 128),
        json.dumps([-0.0] * 128),
    ]
    json_vectors[1 : 1 + len(malformed) + len(edge_cases)] = malformed + edge_cases
    json_vectors[200:260] = [valid_json] * 60
    rows = [
        (post["id"], "tfidf_svd_v2", vector_json)
        for post, vector_json in zip(posts[:300], json_vectors)
    ]
    rows += [(1, "tfidf_svd_v2", valid_json), (posts[0]["id"], "retired", valid_json)]
    rows += [
        (post["id"], "tfidf_svd_v1", json.dumps([0.5] * 24)) for post in posts[290:310]
    ]
    return [
        {
            "post_row_id": post_row_id,
            "method": "tfidf+svd" if i % 9 else None,
            "dim": DIMS.get(version) if i % 5 else 3,
            "vector_json": vector_json,
            "model_version": version,
            "created_at": START if i % 4 else None,
        }
        for i, (post_row_id, version, vector_json) in enumerate(rows)
    ]


def _make_models() -> list[dict]:
    rng = np.random.default_rng(8)
    rows = []
    for version, dim in DIMS.items():
        loadings = {
            term: _make_topic_vector(topic, dim, rng)
            for topic, terms in enumerate(TOPICS)
            for term in terms[:-1]
        }
        # Add one term with negative similarity to every topic and one with a zero vector.
        loadings |= {"opposite": -np.eye(dim)[-1], "nowhere": np.zeros(dim)}
        loadings |= {"ａｂ": np.eye(dim)[1], "\U0001d4b3\U0001d4b4": np.eye(dim)[2]}
        rows += [
            dict(
                model_version=version,
                term=term,
                idf=rng.uniform(1, 5),
                loadings=list(vector),
            )
            for term, vector in loadings.items()
        ]
    return rows


def _make_keywords() -> list[dict]:
    rows = [
        ("tfidf_svd_v2", 8, *id_and_terms)
        for id_and_terms in enumerate(["ab0, ab1", "", None])
    ]
    rows += [("tfidf_svd_v2", 8, 9, "stray"), ("tfidf_svd_v2", 10, 3, "other k")]
    rows += [("tfidf_svd_v3", 8, 4, "other version")]
    return [dict(zip(tables.CLUSTER_TOPICS.columns, (*row, START))) for row in rows]


def _make_labels(rng: random.Random, posts: list[dict]) -> list[dict]:
    ids = [post["id"] for post in posts]
    rows = [(post["id"], "tfidf_svd_v3", 8, post["topic"]) for post in posts[:250]]
    rows += [
        (p["id"], "tfidf_svd_v3", 12, p["topic"] + rng.randrange(3)) for p in posts[99:]
    ]
    rows += [(post["id"], "tfidf_svd_v2", 10, post["topic"]) for post in posts[::2]]
    rows += [(1, "tfidf_svd_v3", 12, 0), (ids[300], "lonely", 2, 1)]
    rows += [
        (post_id, version, 1, 0)
        for post_id in ids[:9]
        for version in ("Whole", "whole")
    ]
    rows += [
        (ids[i], version, 3, i) for i in range(3) for version in ("apart", "apart2")
    ]
    return [dict(zip(tables.CLUSTER_LABELS.columns, row)) for row in rows]


def _make_updates(rng: random.Random) -> list[dict]:
    titles = {f"{prefix}{i}": _text(rng) for prefix in "pPn" for i in range(25)}
    rows = []
    for i in range(300):
        post_id = rng.choice(list(titles)) if i % 3 else "n0"
        title = rng.choice(
            [titles[post_id]] * 5 + ["", "edited " + titles[post_id], "unheard"]
        )
        rows.append(
            {
                "update_seq": 2**55 + i if i > 20 else i - 10,
                "seen_at": _random_timestamp(rng),
                "post_id": post_id,
                "board": rng.choice(BOARDS),
                "title": title,
                "body": "",
                "clean_text": title,
                "author_masked": "user_000002",
                "created_at": rng.choice([START, None]),
                "post_url": rng.choice(["a.png"] * 7 + [""]),
                "image_url": rng.choice(["a.png", None]),
                "is_ad": rng.random() < 0.1,
            }
        )
    return rows


def _make_crawl_runs() -> list[dict]:
    run_configs = [
        (1, 1000, "lab,desk,Desk", 200),
        (2, 20, "\u00a0desk ,, lab,desk,", 200),
        (3, 1000, "éclair,lab", 2),
        (4, 0, "desk", 200),
        (5, 10, " , ", 200),
        (9, 10, "desk", 200),
    ]
    return [
        dict(zip(tables.CRAWL_RUNS.columns, (run_id, START, *rest)))
        for run_id, *rest in run_configs
    ]


def make_entry_html(
    post_id: str, title: str, href: str = "/r/a/", timestamp: str = "2024-03-04"
) -> str:
    """Return well-formed HTML for a single listing page entry."""
    return (
        f'<div class="thing link" data-fullname="t3_{post_id}"><div class="entry">'
        f'<p class="title"><a class="title plain" href="{escape(href)}">{escape(title)}</a></p>'
        f'sent <time datetime="{timestamp}">then</time> by <a class="author">name_of_{post_id}</a>'
        f'<ul><li><a class="comments" href="/r/a/comments/{post_id}/">2</a></div></div>'
    )


def _make_pages(rng: random.Random) -> list[dict]:
    links = [
        "/r/a/b/",
        "/other",
        "https://x.example/A.PNG",
        "//preview.pics.example/a?b=1&c=2",
    ]
    requests = [(1, "desk")] * 25 + [
        (run, board) for run in range(1, 7) for board in BOARDS
    ] * 2
    rng.shuffle(requests)
    rows = []
    for i, (run_id, board) in enumerate(requests):
        entries = rng.sample(EDGE_CASE_ENTRIES, 2) + [
            make_entry_html(
                f"{rng.choice('pn')}{rng.randrange(60)}",
                rng.choice([_text(rng)] * 6 + ["", rng.choice(EDGE_CASE_TEXTS)]),
                rng.choice(links),
                rng.choice(EDGE_CASE_TIMESTAMPS),
            )
            for _ in range(rng.randrange(6))
        ]
        cursor = "after=" + rng.choice(
            [f"t3_{i}%2F&amp;x=1"] * 14 + ["same"] * 5 + [""]
        )
        html = (
            '<html><script>\'<div class="thing" data-fullname="t3_js">\'</script>'
            f'<a href="?after=decoy"></a>{"".join(rng.sample(entries, len(entries)))}'
            f'<span class="nav next-button"><b><a href="?count=25&amp;{cursor}">next</a></b></span>'
        )
        rows.append(
            {
                "fetch_seq": 2**40 + 3 * i,
                "run_id": run_id,
                "board": board,
                "page_no": max(
                    1, requests[: i + 1].count((run_id, board)) - rng.randrange(3)
                ),
                "fetched_at": _random_timestamp(rng, days=1),
                "status": rng.choice([200] * 9 + [429, 429, 503, None]),
                "html": rng.choice([html] * 24 + [None, html[: html.rfind("</div>")]]),
            }
        )
    return rows


def _make_search_queries(rng: random.Random) -> list[dict]:
    skipped = [None, "", "\t\u3000", ":help", " :PCA\u00a0", "Quit\n", "EXIT"]
    edge_cases = [
        "quit now",
        ":helps",
        "opposite",
        "nowhere",
        "ab1 ab2",
        " AB1\u2003ab2",
        "ab2 ab1",
    ]
    texts = (
        skipped
        + edge_cases
        + EDGE_CASE_TEXTS
        + [_text(rng, 3) for _ in range(130)]
        + ["cd1 cd2"] * 60
    )
    return [
        {
            "query_id": 2**40 + i,
            "asked_at": _random_timestamp(rng, days=8),
            "text": text,
        }
        for i, text in enumerate(reversed(texts))
    ]
