"""DuckDB SQL for the input table views shared by many queries."""

WHITESPACE_CHARS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
ZERO_VECTOR = "list_transform(range(128), lambda i: 0.0::DOUBLE)"
CLUSTERS = "SELECT range::INTEGER AS cluster_id FROM range(8)"

_NUMBER_PATTERN = r"\s*-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?\s*"


def normalize_whitespace(text: str) -> str:
    """Build SQL that collapses whitespace to single spaces and trims the result."""
    return f"trim(regexp_replace(coalesce({text}, ''), '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def strip_markup(text: str) -> str:
    """Build SQL that removes HTML tags and URLs from text."""
    without_tags = f"regexp_replace({text}, '<[^>]+>', ' ', 'g')"
    return normalize_whitespace(
        f"regexp_replace({without_tags}, 'http[^{WHITESPACE_CHARS}]+', ' ', 'g')"
    )


def tokens(text: str) -> str:
    """Build SQL that splits text into a list of lowercase tokens."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]{{2,}}')"


def norm(vector: str) -> str:
    """Build SQL for a vector's L2 norm."""
    return f"sqrt(list_sum(list_transform({vector}, lambda y: y * y)))"


def l2_normalize(vector: str) -> str:
    """Build SQL that scales a vector to unit length."""
    return f"list_transform({vector}, lambda x: x / ({norm(vector)} + 1e-12))"


def cosine(left: str, right: str) -> str:
    """Build SQL for the cosine similarity of two vectors (null if either is a zero vector)."""
    dot_product = f"array_dot_product({left}::DOUBLE[128], {right}::DOUBLE[128])"
    return f"({dot_product} / nullif({norm(left)} * {norm(right)}, 0))"


def weights(texts: str, terms: str) -> str:
    """Build SQL for the L2-normalized TF-IDF weights of ``(id, clean_text)`` rows."""
    return f"""
        SELECT id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY id)) AS weight
        FROM (SELECT id, term, count(*) AS n
              FROM (SELECT id, unnest({tokens("clean_text")}) AS term FROM ({texts})) GROUP BY ALL)
        JOIN ({terms}) USING (term)"""


def embedded(texts: str) -> str:
    """Build SQL to embed ``(id, clean_text)`` rows with the saved model and count known terms."""
    return f"""
        SELECT id, coalesce(n, 0)::INTEGER AS known_terms, coalesce({l2_normalize("v")}, {ZERO_VECTOR}) AS vector
        FROM ({texts}) LEFT JOIN (
            SELECT id, max(n) AS n, list(total ORDER BY axis) AS v
            FROM (SELECT id, axis, count(*) AS n, sum(weight * loading) AS total
                  FROM (SELECT id, weight, unnest(loadings) AS loading, unnest(range(128)) AS axis
                        FROM ({weights(texts, SAVED_TERMS)}) JOIN ({SAVED_TERMS}) USING (term))
                  GROUP BY ALL)
            GROUP BY id) USING (id)"""


def rank_clusters(vectors: str) -> str:
    """Build SQL that ranks all clusters by cosine distance for each ``(id, vector)`` row."""
    return f"""
        SELECT *,
               row_number() OVER (PARTITION BY id ORDER BY round(distance, 9), cluster_id) AS rank
        FROM (SELECT v.* EXCLUDE (vector), cluster_id, size,
                     least(2, greatest(0, 1 - coalesce({cosine("vector", "centroid")}, 0)))
                         AS distance
              FROM ({vectors}) v, ({CENTROIDS}))"""


ELIGIBLE = "SELECT * FROM posts WHERE clean_text <> '' AND is_ad IS NOT TRUE"

SAVED_TERMS = (
    "SELECT term, idf, loadings FROM model_terms WHERE model_version = 'tfidf_svd_v2'"
)

SAVED_KEYWORDS = f"""
    SELECT cluster_id, coalesce(top_terms, '') AS top_terms
    FROM ({CLUSTERS})
    LEFT JOIN (FROM cluster_topics WHERE model_version = 'tfidf_svd_v2' AND k = 8)
    USING (cluster_id)"""

DISTINCT_QUESTIONS = f"""
    SELECT DISTINCT query_id AS id, asked_at, text AS clean_text FROM questions
    WHERE lower({normalize_whitespace("text")}) NOT IN ('', ':help', ':pca', ':exit', ':quit', 'exit', 'quit')"""

PARSED_VECTORS = rf"""
    SELECT * EXCLUDE (numbers),
           CASE WHEN list_bool_and(list_transform(numbers, lambda x: isfinite(x)))
                THEN numbers END AS vector
    FROM (SELECT *, CASE WHEN regexp_full_match(vector_json, '\s*\[{_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*\]\s*')
                         THEN try_cast(vector_json AS DOUBLE[]) END AS numbers
          FROM post_embeddings)"""

USABLE_VECTORS = f"""
    SELECT id, title, clean_text, cluster_id AS label, vector
    FROM ({PARSED_VECTORS}) JOIN posts ON id = post_row_id
    WHERE model_version = 'tfidf_svd_v2' AND len(vector) = 128"""

CENTROIDS = f"""
    SELECT cluster_id, coalesce(n, 0) AS size, coalesce(v, {ZERO_VECTOR}) AS mean_vector,
           coalesce({l2_normalize("v")}, {ZERO_VECTOR}) AS centroid
    FROM ({CLUSTERS}) LEFT JOIN (
        SELECT label AS cluster_id, max(n) AS n, list(mean ORDER BY axis) AS v
        FROM (SELECT label, axis, count(*) AS n, avg(x) AS mean
              FROM (SELECT label, unnest(vector) AS x, unnest(range(128)) AS axis
                    FROM ({USABLE_VECTORS}))
              GROUP BY ALL)
        GROUP BY label) USING (cluster_id)"""
