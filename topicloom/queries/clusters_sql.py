"""DuckDB SQL for the queries that evaluate stored clusters."""

from topicloom.queries.inputs_sql import (
    CENTROIDS,
    ELIGIBLE,
    SAVED_TERMS,
    USABLE_VECTORS,
    embedded,
    norm,
    rank_clusters,
    strip_markup,
    weights,
)
from topicloom.queries.posts_sql import NEEDS_CLEANING, RAW_TEXT, UPSERT_POSTS

ASSIGN_NEW_POSTS = f"""
    SELECT id, cluster_id, distance, known_terms
    FROM ({rank_clusters(embedded(ELIGIBLE + " AND cluster_id IS NULL"))}) WHERE rank = 1"""

CLUSTER_CENTROIDS = CENTROIDS

CENTROID_DISTANCES = f"""
    SELECT id, cluster_id, list_distance(vector, mean_vector) AS distance
    FROM ({USABLE_VECTORS}), ({CENTROIDS}) WHERE size > 0"""

CLUSTER_REPRESENTATIVES = f"""
    SELECT cluster_id, scope,
           row_number() OVER (PARTITION BY cluster_id, scope
                              ORDER BY round(distance, 9), id)::INTEGER AS rank,
           id, distance, coalesce(title, '') AS title
    FROM ({CENTROID_DISTANCES})
    JOIN (SELECT id, title,
                 unnest(if({norm("vector")} > 0, ['all', 'nonzero'], ['all'])) AS scope
          FROM ({USABLE_VECTORS})) USING (id)
    QUALIFY rank <= 3"""

CLUSTER_QUALITY = f"""
    WITH members AS (FROM ({USABLE_VECTORS}) WHERE label BETWEEN 0 AND 7),
    gaps AS (
        SELECT x.id, x.label = y.label AS own, avg(pow(list_distance(x.vector, y.vector), 2)) AS gap
        FROM members x JOIN members y ON x.id <> y.id GROUP BY x.id, x.label, y.label),
    sides AS (
        SELECT id, min(gap) FILTER (own) AS a, min(gap) FILTER (NOT own) AS b FROM gaps GROUP BY id)
    SELECT cluster_id, size, sum(pow(list_distance(vector, mean_vector), 2)) AS inertia,
           avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FILTER (b IS NOT NULL)
               AS silhouette
    FROM members LEFT JOIN sides USING (id) JOIN ({CENTROIDS}) ON cluster_id = label
    GROUP BY ALL"""

_LABELLED = f"""
    SELECT id, label, vector FROM ({USABLE_VECTORS})
    WHERE label IS NOT NULL AND {norm("vector")} > 0"""

STALE_LABELS = f"""
    SELECT id, label AS cluster_id, r.cluster_id AS nearest_cluster_id, distance
    FROM ({rank_clusters(_LABELLED)}) r WHERE rank = 1 AND label <> r.cluster_id"""

UPDATE_CHANGED_POSTS = f"""
    WITH merged AS (
        SELECT id, post_id, is_ad,
               CASE WHEN {NEEDS_CLEANING} THEN {strip_markup(RAW_TEXT)} ELSE clean_text END AS clean_text
        FROM ({UPSERT_POSTS})),
    fit AS (SELECT id, clean_text FROM merged WHERE clean_text <> '' AND is_ad IS NOT TRUE),
    kept AS (
        SELECT id, 'kept' AS action, vector, label AS cluster_id
        FROM ({USABLE_VECTORS}) JOIN fit USING (id, clean_text) WHERE label BETWEEN 0 AND 7),
    fresh AS ({embedded("FROM fit ANTI JOIN kept USING (id)")}),
    members AS (
        FROM kept
        UNION ALL
        SELECT id, 'embedded', vector, cluster_id
        FROM fresh JOIN ({rank_clusters("FROM fresh")}) USING (id) WHERE rank = 1),
    sizes AS (SELECT cluster_id, count(*) AS size FROM members GROUP BY 1),
    heaviest AS (
        SELECT cluster_id, term, round(sum(weight) / size, 9) AS mean
        FROM ({weights("FROM fit", SAVED_TERMS)})
        JOIN members USING (id) JOIN sizes USING (cluster_id)
        GROUP BY cluster_id, term, size
        QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY mean DESC, term) <= 10),
    named AS (
        SELECT cluster_id, size,
               coalesce(string_agg(term, ', ' ORDER BY mean DESC, term), '') AS top_terms
        FROM sizes LEFT JOIN heaviest USING (cluster_id) GROUP BY cluster_id, size)
    SELECT post_id, coalesce(action, 'excluded') AS action, vector, cluster_id, size, top_terms
    FROM merged LEFT JOIN members USING (id) LEFT JOIN named USING (cluster_id)"""
