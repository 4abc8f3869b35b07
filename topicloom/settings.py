"""Shared job settings and their defaults."""

from dataclasses import dataclass

MODEL_VERSION = "tfidf_svd_v2"
DIM = 128
K = 8
SEED = 42
NUM_KEYWORDS = 10
NUM_REPRESENTATIVES = 3
NUM_RECENT_POSTS = 5
NUM_SIMILAR_POSTS = 5


@dataclass(frozen=True)
class SiteSettings:
    """Site-specific settings for the forum being ingested."""

    base_url: str = "https://forum.example"
    # A URL is an image if it ends with one of these suffixes or contains one of these hosts.
    image_suffixes: tuple[str, ...] = (".jpg", ".jpeg", ".png", ".gif", ".webp")
    image_hosts: tuple[str, ...] = ("i.pics.example/", "preview.pics.example/")
    # An entry is flagged as an ad if any of these words appears anywhere in its text.
    ad_words: tuple[str, ...] = ("promoted", "advertisement", "sponsored")
    # Set a secret salt to protect hashed author names against dictionary attacks.
    mask_salt: str = ""


@dataclass(frozen=True)
class VocabularyRule:
    """Criteria for selecting the most frequent terms within the document frequency bounds."""

    max_terms: int = 5000
    min_posts: int = 5
    max_post_share: float = 0.7


# Sparse TF-IDF clustering uses a smaller vocabulary with no document frequency bounds.
SPARSE_VOCABULARY = VocabularyRule(max_terms=3000, min_posts=1, max_post_share=1.0)


@dataclass(frozen=True)
class TopicSettings:
    """Settings for a full topic model fit, from vocabulary selection to keyword extraction."""

    model_version: str = MODEL_VERSION
    k: int = K
    dim: int = DIM
    vocabulary: VocabularyRule = VocabularyRule()
    keywords: int = NUM_KEYWORDS
    representatives: int = NUM_REPRESENTATIVES
    # Limit the fit to the N most recently stored posts; None uses all posts.
    latest: int | None = None
