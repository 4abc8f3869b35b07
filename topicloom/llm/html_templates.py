"""Extract the main text of web pages by inferring each host's template.

This follows Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003):

1. A token's occurrence vector holds its count on each page of its host. Frequent tokens with the
   same vector form an equivalence class, since they come from the same template fragment.
2. A class is valid if its tokens always appear in the same order, and it always occupies the same
   slot of its enclosing class. The nested valid classes make up the template.
3. The remaining text fills the template's slots. The article is the part of the template whose
   slots contain most of the host's body text.

Vectors are compared by a sum of hashes, so every step aggregates before its shuffle and no task
has to collect all the pages of a host.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from topicloom.functions.batches import arrow_batch_udf
from topicloom.llm.columns import AliasedRows
from topicloom.llm.html_slots import article_text
from topicloom.llm.html_tokens import OPEN, ROOT, TEXT, tokenise
from topicloom.operators.scaling import join_lookup
from topicloom.sources.scratch import Staging, stage_to_parquet

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)
_PLACEMENTS_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(["role", "class_id", "order", "slot"], pa.int64())
        | {"share": pa.float64()}
    )
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds that a token class must meet to be included in a template."""

    min_pages: int = 4
    # Also caps the template size at 1 / min_share times the average page's token count.
    min_share: float = 0.2
    # Fraction of a class's pages that must agree on its token order and slot.
    min_agreement: float = 0.9


def infer_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return one row per ``host`` with enough pages, containing its ``template`` tokens.

    Each token has a ``role``, a ``class_id``, a ``slot`` (the token of the enclosing class that its
    class follows) and, for elements, the mean ``share`` of a page's slot text that it contains.
    Pages without a host or HTML are ignored. Pages with identical tokens are deduplicated,
    regardless of URL, menus and adverts, since copies of an article are not evidence of a template.
    """

    @arrow_batch_udf("kinds array<byte>, roles array<long>, chars array<int>")
    def tokenise_pages(htmls: pa.Array) -> pa.Array:
        kinds, roles, chars = [], [], []
        for html in htmls:
            page_kinds, page_roles, _, page_chars = zip(*tokenise(html.as_py()))
            kinds.append(page_kinds)
            roles.append(page_roles)
            chars.append(page_chars)
        return pa.StructArray.from_arrays(
            [kinds, roles, chars], ["kinds", "roles", "chars"]
        )

    @arrow_batch_udf(from_arrow_type(_PLACEMENTS_TYPE))
    def compute_placements(
        kinds: pa.Array, roles: pa.Array, chars: pa.Array, classes: pa.Array
    ) -> pa.Array:
        return pa.array(
            (
                _place_classes(
                    *(seq.values.to_numpy().tolist() for seq in page),
                    _as_dict(host_classes)
                )
                for *page, host_classes in zip(kinds, roles, chars, classes)
            ),
            _PLACEMENTS_TYPE,
        )

    valid_pages = pages.select(_extract_host(col("url")).alias("host"), "html").where(
        (col("host") != "") & (col("html") != "")
    )
    with Staging() as staging:
        sequences = staging.table(
            valid_pages.select("host", tokenise_pages("html").alias("own"))
            .select("host", xxhash64("own.roles").alias("page"), "own.*")
            .dropDuplicates(["host", "page"])
        )
        classes = staging.table(_equivalence_classes(sequences, thresholds, staging))
        layouts = (
            join_lookup(sequences, classes, ["host"], "page")
            .select(
                "host",
                compute_placements("kinds", "roles", "chars", "classes").alias(
                    "placed"
                ),
            )
            .select("host", inline("placed"))
            .groupBy("host", "role", "class_id", "order", "slot")
            .agg(count("*").alias("pages"), F.sum("share").alias("share"))
        )
        token = struct("role", "share", "class_id", "usual.slot")
        return stage_to_parquet(
            layouts.groupBy("host", "role", "class_id")
            .agg(
                F.max(struct("pages", "order", "slot")).alias("usual"),
                F.sum("pages").alias("pages"),
                F.round(F.sum("share") / F.sum("pages"), 6).alias("share"),
            )
            .where(col("usual.order").isNotNull())
            .where(col("usual.pages") >= thresholds.min_agreement * col("pages"))
            .groupBy("host")
            .agg(collect_list(token).alias("template"))
        )


def extract_articles(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, one per line, from the full HTML.

    Excludes template text, scripts, forms and elements marked up as menus, adverts, comments or
    similar boilerplate. For elements that match no template (e.g. the host has too few pages or
    the URL is null), the page itself is the only sample. Null or empty HTML yields ``''``. Ties
    between containers of equal weight go to the first. Duplicate rows get identical results.
    """

    @arrow_batch_udf("string")
    def extract_text(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        pages = zip(htmls, templates)
        texts = (
            article_text(
                tokenise(html.as_py()), _as_dict(template), _sitewide_tokens(template)
            )
            for html, template in pages
        )
        return pa.array(texts, pa.string())

    aliased = AliasedRows(pages)
    pages_with_host = aliased.rows.withColumn("host", _extract_host(aliased["url"]))
    joined = join_lookup(
        pages_with_host,
        templates,
        ["host"],
        F.hash(aliased["url"], aliased["html"]),
        "left",
    )
    return aliased.restore(joined, text=extract_text(aliased.text("html"), "template"))


def _extract_host(url: Column) -> Column:
    return lower(regexp_extract(coalesce(url, lit("")), _HOST_PATTERN, 1))


def _as_dict(entries: pa.ListScalar, value_field: int | str = 1) -> dict:
    """Convert a list of structs to a dict that maps the first field to ``value_field``."""
    if not entries.is_valid:
        return {}
    return dict(
        zip(
            *(entries.values.field(ref).to_numpy().tolist() for ref in (0, value_field))
        )
    )


def _sitewide_tokens(template: pa.ListScalar) -> set[int]:
    """Return the tokens in the root's class, which appear on every page of the host."""
    classes = _as_dict(template, "class_id")
    return {role for role, class_id in classes.items() if class_id == classes.get(ROOT)}


def _equivalence_classes(
    sequences: DataFrame, thresholds: TemplateThresholds, staging: Staging
) -> DataFrame:
    """Group each host's frequent tokens into equivalence classes, dropping text-only classes."""
    # Each occurrence adds its page's hash, so equal occurrence vectors have equal sums.
    page_hash = shiftrightunsigned("page", 24).cast("decimal(18, 0)")
    roles, kinds = col("roles"), col("kinds")
    sorted_tokens = sort_array(arrays_zip(roles.alias("role"), kinds.alias("kind")))
    is_first = ~get("ordered", col("at") - 1)["role"].eqNullSafe(col("token.role"))
    tokens = (
        sequences.select(
            "host", page_hash.alias("number"), sorted_tokens.alias("ordered")
        )
        .select("host", "number", "ordered", posexplode("ordered").alias("at", "token"))
        .groupBy("host", "token.role", "token.kind")
        .agg(F.sum("number").alias("vector"), count_if(is_first).alias("pages"))
        .where(col("pages") >= thresholds.min_pages)
    )
    host_page_counts = staging.table(
        sequences.groupBy("host").agg(count("*").alias("host_pages"))
    )
    has_markup = F.max(col("kind") != TEXT).over(Window.partitionBy("host", "class_id"))
    return (
        join_lookup(tokens, host_page_counts, ["host"], "role")
        .where(col("pages") >= thresholds.min_share * col("host_pages"))
        .withColumn("class_id", xxhash64("vector", "pages"))
        .withColumn("has_markup", has_markup)
        .where("has_markup")
        .groupBy("host")
        .agg(collect_list(struct("role", "class_id")).alias("classes"))
    )


@dataclass
class _Occurrence:
    """One occurrence of a class's tokens, starting after token ``slot`` of the enclosing class."""

    class_id: int
    slot: int | None
    roles: list[int] = field(default_factory=list)


def _place_classes(
    kinds: Sequence[int],
    roles: Sequence[int],
    chars: Sequence[int],
    classes: dict[int, int],
) -> list[tuple]:
    """Return ``(role, class_id, order, slot, share)`` for each classified token on a page.

    The order is null if the class has conflicting layouts on this page, or is not properly nested
    in its enclosing class.
    """
    class_sizes = Counter(classes.values())
    layouts: dict[int, tuple] = {}
    stack: list[_Occurrence] = []
    invalid_layout = (None, None)
    for role in filter(classes.__contains__, roles):
        class_id = classes[role]
        if all(class_id != occurrence.class_id for occurrence in stack):
            stack.append(_Occurrence(class_id, stack[-1].roles[-1] if stack else None))
        while stack[-1].class_id != class_id:
            layouts[stack.pop().class_id] = invalid_layout
        stack[-1].roles.append(role)
        if len(stack[-1].roles) == class_sizes[class_id]:
            completed = stack.pop()
            layout = (hash(tuple(completed.roles)), completed.slot)
            layouts[class_id] = (
                layout if layouts.get(class_id, layout) == layout else invalid_layout
            )
    chars_by_role, total_chars = Counter(), 0
    for kind, role, token_chars in zip(kinds, roles, chars):
        if kind != TEXT:
            chars_by_role[role if kind == OPEN else ~role] += (
                -total_chars if kind == OPEN else total_chars
            )
        elif role not in classes:
            total_chars += token_chars
    return [
        (
            role,
            classes[role],
            *layouts.get(classes[role], invalid_layout),
            chars_by_role[role] / (total_chars or 1),
        )
        for role in classes.keys() & roles
    ]
