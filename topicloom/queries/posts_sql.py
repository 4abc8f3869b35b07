"""DuckDB SQL for the queries on the posts table."""

from topicloom.queries.inputs_sql import (
    ELIGIBLE,
    USABLE_VECTORS,
    strip_markup,
    normalize_whitespace,
)

RAW_TEXT = "coalesce(title, '') || ' ' || coalesce(body, '')"
NEEDS_CLEANING = "coalesce(clean_text, '') = '' AND is_ad IS NOT TRUE"

UPSERT_POSTS = """
    WITH last AS (
        SELECT *, min(update_seq) OVER (PARTITION BY post_id) AS first_seq,
               arg_min(board, update_seq) OVER (PARTITION BY post_id) AS first_board
        FROM post_updates
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY update_seq DESC) = 1)
    SELECT coalesce(p.id, (SELECT coalesce(max(id), 0) FROM posts)
                          + row_number() OVER (PARTITION BY p.id IS NULL ORDER BY first_seq)) AS id,
           post_id, coalesce(p.board, first_board) AS board, l.title, l.body, l.clean_text,
           l.author_masked, l.created_at, l.post_url, l.image_url, l.is_ad, p.cluster_id
    FROM last l LEFT JOIN posts p USING (post_id)
    UNION ALL
    SELECT * FROM posts ANTI JOIN last USING (post_id)"""

POST_EDIT_HISTORY = """
    WITH marked AS (
        SELECT *, (title, post_url, is_ad) IS DISTINCT FROM
                  lag((title, post_url, is_ad)) OVER (PARTITION BY post_id ORDER BY update_seq)
                      AS edit
        FROM (SELECT DISTINCT * FROM post_updates)),
    numbered AS (
        SELECT *, count(*) FILTER (edit) OVER (PARTITION BY post_id ORDER BY update_seq) AS n
        FROM marked)
    SELECT post_id, n::INTEGER AS version_no, title, post_url, is_ad,
           arg_min(seen_at, update_seq) AS valid_from,
           lead(valid_from) OVER (PARTITION BY post_id ORDER BY n) AS valid_to,
           count(*) AS sightings
    FROM numbered GROUP BY post_id, n, title, post_url, is_ad"""

BACKFILL_CLEAN_TEXT = f"""
    SELECT id, CASE WHEN {NEEDS_CLEANING} THEN {strip_markup(RAW_TEXT)} ELSE clean_text END AS clean_text,
           {NEEDS_CLEANING} AS backfilled
    FROM posts"""

RECLEAN_POSTS = f"""
    SELECT id, clean_text AS old_text, {strip_markup(RAW_TEXT)} AS new_text
    FROM ({ELIGIBLE}) WHERE new_text <> old_text"""

ELIGIBLE_POSTS = f"SELECT id, clean_text FROM ({ELIGIBLE})"

LATEST_POSTS = f"""
    SELECT id, row_number() OVER (ORDER BY id DESC)::INTEGER AS rank,
           coalesce(title, '') AS title, clean_text
    FROM ({ELIGIBLE}) QUALIFY rank <= 2000"""

STAGE_COVERAGE = f"""
    SELECT board, count(*) AS posts, count(*) FILTER (is_ad) AS ads,
           count(*) FILTER ({NEEDS_CLEANING}) AS pending, count(*) FILTER (fit) AS eligible,
           count(*) FILTER (fit AND has_vector) AS embedded,
           count(*) FILTER (fit AND has_vector AND cluster_id BETWEEN 0 AND 7) AS labelled
    FROM (SELECT *, id IN (SELECT id FROM ({ELIGIBLE})) AS fit,
                 id IN (SELECT id FROM ({USABLE_VECTORS})) AS has_vector FROM posts)
    GROUP BY board"""

WRITE_CLUSTER_IDS = """
    SELECT id, p.cluster_id AS old_cluster_id, coalesce(l.cluster_id, p.cluster_id) AS cluster_id,
           coalesce(l.cluster_id, p.cluster_id) IS DISTINCT FROM p.cluster_id AS changed
    FROM posts p
    LEFT JOIN cluster_labels l ON post_row_id = id AND model_version = 'tfidf_svd_v3' AND k = 12"""

_STORED_COLUMNS = {
    "posts": "id post_id board title body clean_text author_masked created_at post_url image_url"
    " is_ad cluster_id",
    "post_embeddings": "post_row_id method dim vector_json model_version created_at",
    "cluster_topics": "model_version k cluster_id top_terms created_at",
}

IMPORT_STORED_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count,
           count(*) FILTER ({column}::VARCHAR = '') AS empty_count,
           count(DISTINCT {column}) AS distinct_count
    FROM {table}"""
    for table, columns in _STORED_COLUMNS.items()
    for column in columns.split()
)

COMPOSE_TEXT = f"SELECT id, {RAW_TEXT} AS text FROM posts"

NORMALIZE_WHITESPACE = f"SELECT id, {normalize_whitespace('title')} AS title FROM posts"

STRIP_MARKUP = f"SELECT id, {strip_markup('body')} AS body FROM posts"

DETECT_IMAGE_URL = r"""
    SELECT id, post_url,
           CASE WHEN regexp_matches(lower(post_url),
                                    '\.(jpe?g|png|gif|webp)$|(i|preview)\.pics\.example/')
                THEN post_url END AS image_url
    FROM posts"""
