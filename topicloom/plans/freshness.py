"""Freshness checks for derived tables that serve as caches.

Each derived table is published with a fingerprint of its upstream tables' directories at build
time. Release order is not sufficient: a slow job can publish last even though its inputs were
replaced while it ran.
"""

from hashlib import sha256

from topicloom.sources.results import (
    CENTROIDS,
    NEWEST_POSTS,
    VECTOR_ARRAYS,
    VECTOR_WEIGHTS,
)
from topicloom.sources.store import Draft, Release
from topicloom.sources.tables import (
    MODEL_TERMS,
    POST_EMBEDDINGS,
    POSTS,
    TableSpec,
    TableSource,
)

_UPSTREAM_TABLES = {
    VECTOR_ARRAYS: (POST_EMBEDDINGS,),
    VECTOR_WEIGHTS: (POST_EMBEDDINGS, MODEL_TERMS),
    # POSTS is omitted so that ingestion does not invalidate the centroids. Jobs that change
    # labels invalidate them explicitly.
    CENTROIDS: (POST_EMBEDDINGS, MODEL_TERMS),
    NEWEST_POSTS: (POSTS,),
}


def compute_fingerprint(
    release: Release, *tables: TableSpec, model_version: str = ""
) -> int:
    """Return a hash that changes whenever the tables, or one model version's rows, may change."""
    entries = [release.tables.get(table.name) for table in tables]
    locations = [
        entry and (entry.versions.get(model_version, entry.whole), entry.ranges)
        for entry in entries
    ]
    return int(sha256(repr(locations).encode()).hexdigest()[:15], 16)


def mark_current(draft: Draft, table: TableSpec, model_version: str = "") -> None:
    """Mark ``table`` as fresh by recording the fingerprint of its upstream tables in the draft."""
    fingerprint = compute_fingerprint(
        draft, *_UPSTREAM_TABLES[table], model_version=model_version
    )
    draft.notes[_lineage_key(table, model_version)] = fingerprint


def is_current(tables: TableSource, table: TableSpec, model_version: str = "") -> bool:
    """Return whether ``table`` has been written and its upstream tables are unchanged since."""
    return isinstance(tables, Release) and tables.notes.get(
        _lineage_key(table, model_version)
    ) == compute_fingerprint(
        tables, *_UPSTREAM_TABLES[table], model_version=model_version
    )


def _lineage_key(table: TableSpec, model_version: str) -> str:
    return f"{table.name}.made_from.{model_version}"
