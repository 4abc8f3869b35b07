"""DuckDB SQL for the queries on terms."""

from topicloom.queries.inputs_sql import (
    DISTINCT_QUESTIONS,
    CLUSTERS,
    ELIGIBLE,
    SAVED_KEYWORDS,
    SAVED_TERMS,
    tokens,
    weights,
)

TOKENIZE = f"""
    FROM (SELECT id, generate_subscripts(words, 1)::INTEGER AS position, unnest(words) AS term
          FROM (SELECT id, {tokens("clean_text")} AS words FROM ({ELIGIBLE})))
    WHERE term NOT IN (FROM stop_words)"""

TERM_COUNTS = f"SELECT id, term, count(*) AS n FROM ({TOKENIZE}) GROUP BY ALL"

_POST_COUNT = f"(SELECT count(*) FROM ({ELIGIBLE}))"

_TERM_STATISTICS = f"""
    SELECT term, count(*) AS df, sum(n)::BIGINT AS total,
           ln((1 + {_POST_COUNT}) / (1 + count(*))) + 1 AS idf
    FROM ({TERM_COUNTS}) GROUP BY term"""

VOCABULARY = f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_id, df, total, idf
    FROM (FROM ({_TERM_STATISTICS}) WHERE df >= 5 AND 10 * df <= 7 * {_POST_COUNT}
          ORDER BY total DESC, term LIMIT 5000)"""

TFIDF_WEIGHTS = weights(ELIGIBLE, VOCABULARY)

VOCABULARY_DRIFT = f"""
    SELECT term,
           CASE WHEN s.idf IS NULL THEN 'added' WHEN f.idf IS NULL THEN 'dropped' ELSE 'kept' END
               AS status,
           s.idf AS saved_idf, f.idf AS fresh_idf, coalesce(t.df, 0) AS df
    FROM ({SAVED_TERMS}) s FULL JOIN ({VOCABULARY}) f USING (term)
    LEFT JOIN ({_TERM_STATISTICS}) t USING (term)"""

UNKNOWN_QUESTION_TERMS = f"""
    SELECT term, count(DISTINCT id) AS questions, min(asked_at) AS first_asked_at,
           coalesce(max(df), 0) AS posts
    FROM (SELECT id, asked_at, unnest({tokens("clean_text")}) AS term FROM ({DISTINCT_QUESTIONS}))
    LEFT JOIN ({_TERM_STATISTICS}) USING (term)
    WHERE term NOT IN (FROM stop_words) AND term NOT IN (SELECT term FROM ({SAVED_TERMS}))
    GROUP BY term"""

RISING_TERMS = f"""
    WITH weekly AS (
        SELECT cluster_id, date_trunc('week', created_at)::DATE AS week_start, term, count(*) AS n
        FROM ({TERM_COUNTS}) JOIN posts USING (id)
        WHERE cluster_id BETWEEN 0 AND 7 AND created_at IS NOT NULL GROUP BY ALL)
    SELECT w.cluster_id, w.week_start,
           row_number() OVER (PARTITION BY w.cluster_id, w.week_start
                              ORDER BY w.n - coalesce(p.n, 0) DESC, w.term)::INTEGER AS rank,
           w.term, w.n AS posts, coalesce(p.n, 0) AS previous_posts
    FROM weekly w LEFT JOIN weekly p
      ON p.cluster_id = w.cluster_id AND p.term = w.term AND p.week_start = w.week_start - 7
    WHERE w.n > coalesce(p.n, 0) QUALIFY rank <= 10"""

_MEMBERS = """
    SELECT id, clean_text, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM posts
    WHERE cluster_id BETWEEN 0 AND 7
      AND id IN (SELECT post_row_id FROM post_embeddings WHERE model_version = 'tfidf_svd_v2')"""

CLUSTER_TERM_WEIGHTS = f"""
    SELECT cluster_id, term, size, sum(weight) / size AS mean_weight
    FROM ({weights(_MEMBERS, SAVED_TERMS)}) JOIN ({_MEMBERS}) USING (id)
    GROUP BY cluster_id, term, size"""

CLUSTER_KEYWORDS = f"""
    SELECT cluster_id,
           row_number() OVER (PARTITION BY cluster_id
                              ORDER BY round(mean_weight, 9) DESC, term)::INTEGER AS rank,
           term, mean_weight
    FROM ({CLUSTER_TERM_WEIGHTS}) QUALIFY rank <= 10"""

EXTRACT_KEYWORDS = f"""
    WITH fresh AS (
        SELECT 'tfidf_svd_v2' AS model_version, 8 AS k, cluster_id,
               coalesce(string_agg(term, ', ' ORDER BY rank), '') AS top_terms, true AS refreshed
        FROM ({CLUSTERS}) LEFT JOIN ({CLUSTER_KEYWORDS}) USING (cluster_id) GROUP BY cluster_id)
    SELECT * FROM fresh
    UNION ALL
    SELECT model_version, k, cluster_id, top_terms, false
    FROM cluster_topics ANTI JOIN fresh USING (model_version, k, cluster_id)"""

KEYWORD_FIT = f"""
    WITH members AS (SELECT id, cluster_id FROM ({ELIGIBLE}) WHERE cluster_id BETWEEN 0 AND 7),
    sizes AS (SELECT cluster_id, count(*) AS size FROM members GROUP BY 1),
    uses AS (SELECT term, cluster_id AS used_in FROM ({TERM_COUNTS}) JOIN members USING (id)),
    named AS (
        SELECT cluster_id, generate_subscripts(words, 1)::INTEGER AS rank, unnest(words) AS term
        FROM (SELECT cluster_id, split(top_terms, ', ') AS words
              FROM ({SAVED_KEYWORDS}) WHERE top_terms <> ''))
    SELECT cluster_id, rank, term, count(*) FILTER (used_in = cluster_id) AS posts,
           coalesce(posts / size, 0) AS coverage,
           coalesce(posts / nullif(count(used_in), 0), 0) AS specificity
    FROM named LEFT JOIN uses USING (term) LEFT JOIN sizes USING (cluster_id)
    GROUP BY cluster_id, rank, term, size"""

KEYWORD_COHERENCE = f"""
    WITH named AS ({CLUSTER_KEYWORDS}),
    uses AS (SELECT id, cluster_id, term AS used FROM ({TERM_COUNTS}) JOIN named USING (term)),
    events AS (
        SELECT cluster_id, rank, term, bool_or(used = term) AS own, bool_or(used <> term) AS other
        FROM named LEFT JOIN uses USING (cluster_id) GROUP BY cluster_id, rank, term, id)
    SELECT cluster_id, rank, term, count(*) FILTER (own) AS posts,
           count(*) FILTER (own AND other) AS accompanied,
           CASE accompanied WHEN 0 THEN -1 WHEN n THEN 1
                ELSE ln(accompanied * n / (posts * count(*) FILTER (other))) / ln(n / accompanied)
           END AS coherence
    FROM (SELECT *, {_POST_COUNT} AS n FROM events) GROUP BY cluster_id, rank, term, n"""

_SPARSE_TERMS = f"FROM ({_TERM_STATISTICS}) ORDER BY total DESC, term LIMIT 3000"

IDF_WEIGHTS = f"SELECT term, df, idf FROM ({_SPARSE_TERMS})"

TFIDF_REPRESENTATIVES = f"""
    WITH fit AS ({ELIGIBLE}),
    cells AS ({weights(ELIGIBLE, _SPARSE_TERMS)}),
    sizes AS (
        SELECT cluster_id, count(*) AS n FROM fit WHERE cluster_id BETWEEN 0 AND 7 GROUP BY 1),
    centres AS (
        SELECT cluster_id, term, sum(weight / n) AS mean
        FROM cells JOIN fit USING (id) JOIN sizes USING (cluster_id) GROUP BY ALL),
    lengths AS (
        SELECT cluster_id, coalesce(sum(mean * mean), 0) AS squared
        FROM sizes LEFT JOIN centres USING (cluster_id) GROUP BY 1),
    products AS (
        SELECT id, cluster_id, sum(weight * mean) AS dot
        FROM cells JOIN centres USING (term) GROUP BY ALL),
    distances AS (
        SELECT *, sqrt(greatest(0, round(nonzero::INTEGER - 2 * coalesce(dot, 0) + squared, 14)))
                      AS distance,
               unnest(CASE WHEN nonzero THEN ['all', 'nonzero'] ELSE ['all'] END) AS scope
        FROM (SELECT id, title, clean_text, id IN (SELECT id FROM cells) AS nonzero, lengths.*
              FROM fit, lengths)
        LEFT JOIN products USING (id, cluster_id))
    SELECT cluster_id, scope,
           row_number() OVER (PARTITION BY cluster_id, scope
                              ORDER BY round(distance, 9), id)::INTEGER AS rank,
           id, distance, left(coalesce(title, ''), 120) AS title, left(clean_text, 220) AS snippet
    FROM distances QUALIFY rank <= 3"""
