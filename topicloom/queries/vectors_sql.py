"""DuckDB SQL for the vector queries that do not require model fitting."""

from topicloom.queries.inputs_sql import (
    ELIGIBLE,
    PARSED_VECTORS,
    USABLE_VECTORS,
    cosine,
    embedded,
    norm,
    l2_normalize,
)

UPSERT_EMBEDDINGS = f"""
    WITH fresh AS (
        SELECT id AS post_row_id, 'tfidf_svd_v2' AS model_version, vector
        FROM ({embedded(ELIGIBLE)}))
    SELECT post_row_id, model_version, 'tfidf+svd' AS method, 128 AS dim, vector,
           CASE WHEN old.post_row_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
    FROM fresh LEFT JOIN post_embeddings old USING (post_row_id, model_version)
    UNION ALL
    SELECT post_row_id, model_version, method, dim, vector, 'kept'
    FROM ({PARSED_VECTORS}) ANTI JOIN fresh USING (post_row_id, model_version)"""

IMPORT_VECTORS = f"""
    SELECT post_row_id, model_version, status, len(v)::INTEGER AS n_values, {norm("v")} AS norm,
           CASE WHEN status = 'ok' THEN {l2_normalize("v")} END AS vector
    FROM (SELECT post_row_id, model_version, vector AS v,
                 CASE WHEN vector IS NULL THEN 'unreadable'
                      WHEN width IS NULL THEN 'no_model'
                      WHEN len(vector) <> width THEN 'wrong_length'
                      WHEN post_row_id NOT IN (SELECT id FROM posts) THEN 'no_post'
                      ELSE 'ok' END AS status
          FROM ({PARSED_VECTORS})
          LEFT JOIN (SELECT DISTINCT model_version, len(loadings) AS width FROM model_terms)
          USING (model_version))"""

MODEL_ROUNDTRIP = """
    SELECT model_version, term,
           (row_number() OVER (PARTITION BY model_version ORDER BY term) - 1)::INTEGER AS term_id,
           len(loadings)::INTEGER AS dim, idf, loadings
    FROM model_terms"""

VERSION_EMBEDDINGS = f"""
    SELECT id, coalesce(title, '') AS title, clean_text, label AS cluster_id, vector
    FROM ({USABLE_VECTORS})"""

LABELLED_EMBEDDINGS = f"""
    SELECT id, cluster_id, clean_text, vector
    FROM ({USABLE_VECTORS}) JOIN cluster_labels ON post_row_id = id
    WHERE model_version = 'tfidf_svd_v2' AND k = 10"""

L2_NORMALIZE = f"""
    SELECT post_row_id, model_version, {l2_normalize("v")} AS vector
    FROM (SELECT post_row_id, model_version, vector AS v FROM ({PARSED_VECTORS}))
    WHERE v IS NOT NULL"""

VECTOR_DRIFT = f"""
    SELECT id, known_terms, {cosine("stored.vector", "fresh.vector")} AS similarity,
           list_distance(stored.vector, fresh.vector) AS distance
    FROM ({USABLE_VECTORS}) AS stored JOIN ({embedded(USABLE_VECTORS)}) AS fresh USING (id)"""
