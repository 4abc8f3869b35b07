"""Discovery of built-in queries by name."""

from inspect import getmembers, isfunction

from topicloom.queries import (
    clusters,
    crawls,
    posts,
    questions,
    streams,
    terms,
    topics,
    vectors,
)
from topicloom.queries.inputs import Query


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            crawls,
            posts,
            terms,
            vectors,
            clusters,
            topics,
            questions,
            streams,
        )
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
