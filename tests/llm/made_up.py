"""A test corpus covering edge cases. All texts, addresses and card numbers are synthetic."""

import random
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {"aa": "ka lo mi nu te ra so vi", "bb": "ber sch ung öl ach ten zü pf"}
COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    | {"n_chars": "int64"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ONE",
    "?! 12 ... 34",
    "Ünï cödé   İ K ẞ 😀 é \x00 \x1f done\n\nagain\nagain\n \n ",
    "😀 a.b@x.example.org+c@y.example, 10.0.0.255 1.2.3.256 01.002.3.0004.5 x@y",
    "4111 1111-1111 1111, 4111111111111112, +1 (555) 010-0199, +12 34, +4111111111111111",
    "CC-BY cc by cc\nby; GNU General Public License. ALL RIGHTS RESERVED acc by écc by",
    "a a a a a a",
    "x" * 3000,
    "x" * 2000 + " y",
    "tick tock " * 400,
]


def prose(seed: int, words: int = 80, lang: str = "aa") -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(parts)
        for n in (1, 2, 3)
        for parts in product(SYLLABLES[lang].split(), repeat=n)
    ]
    sample = rng.choices(
        vocabulary, [1 / (rank + 8) for rank in range(len(vocabulary))], k=words
    )
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in sample)


def edited(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def junk(seed: int) -> str:
    return " ".join(f"{word.upper()}!! |" for word in prose(seed).split())


def page(page_id: int, article: str) -> str:
    """Build a page that wraps the article in semantic HTML boilerplate."""
    return (
        f"<!DOCTYPE html><title>Title {page_id}</title><script>s='</p>'</script>"
        f"<header><h1>Site</h1></header><nav><a href='/{page_id}'>{prose(page_id, 3)}</a></nav>"
        f"<div class='top-ad'>{prose(-page_id, 9)}</div><article>{article}</article>"
        f"<section id=comments><p>{prose(page_id + 1, 50)}</p></section><footer>&copy; site</footer>"
    )


@cache
def odd_corpus() -> dict[str, list[tuple]]:
    clean_texts = [prose(seed, 40 + seed, "ab"[seed % 2] * 2) for seed in range(120)]
    items = [
        (7, prose(900, 30)),
        (10, prose(901, 12)),
        (3, "Zork, quux!"),
        (4, None),
        (None, "one"),
    ]
    injected = [
        *[clean_texts[60]] * 12,
        *(edited(clean_texts[61], position) for position in range(0, 60, 6)),
        *(f"{prose(seed)}\n{prose(500, 60)}" for seed in range(300, 312)),
        f"{prose(400)} {items[0][1].upper()} {items[1][1]}",
        f"{prose(401)} zork-QUUX",
        prose(402, 30_000),
    ]
    texts = [
        *clean_texts,
        *map(junk, range(200, 230)),
        *injected,
        *EDGE_CASE_TEXTS,
        None,
        "",
    ]
    sources = ["hot", "b", "hot", "Z", "hot", None, "é"]
    documents = [
        (
            i,
            text,
            "ab"[i % 2] * 2 if i < 120 else None,
            sources[i % 7],
            len(text or "") or None,
        )
        for i, text in enumerate(texts)
    ]
    documents += [(-5, prose(600, 15), None, "tiny", 1), (2**40, "", None, "", 0)]
    labels = [(i, int(i < 120), 0) for i in range(0, 150, 3)] + [
        (1, None, None),
        (999, 1, None),
    ]
    pages = [
        (
            i,
            f"https://h{i % 3 or i}.example/{i}",
            page(i, f"<h1>T{i}</h1><p>{clean_texts[i]}"),
        )
        for i in range(30)
    ]
    pages += [
        (30, None, page(30, "<h1>T30</h1><p>" + clean_texts[30])),
        (31, "x", None),
        (32, "", ""),
    ]
    return {
        "documents": documents,
        "labels": labels,
        "benchmark": items + items[:1],
        "pages": pages,
    }


def write_corpus(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(list(columns.items())))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
