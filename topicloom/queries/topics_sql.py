"""DuckDB SQL for the reports on topics and clustering runs."""

from topicloom.queries.inputs_sql import SAVED_KEYWORDS

_TOPIC_POSTS = (
    "SELECT * FROM posts WHERE cluster_id BETWEEN 0 AND 7 AND is_ad IS NOT TRUE"
)

TOPIC_OVERVIEW = f"""
    SELECT cluster_id, coalesce(sum(n), 0)::BIGINT AS posts,
           coalesce(sum(n) / sum(sum(n)) OVER (), 0) AS share, count(board) AS boards,
           first(board ORDER BY n DESC, board) AS top_board, max(newest) AS newest_at, top_terms
    FROM ({SAVED_KEYWORDS})
    LEFT JOIN (SELECT cluster_id, board, count(*) AS n, max(created_at) AS newest
               FROM ({_TOPIC_POSTS}) GROUP BY ALL) USING (cluster_id)
    GROUP BY cluster_id, top_terms"""

TOPIC_TRENDS = f"""
    WITH daily AS (
        SELECT cluster_id, created_at::DATE AS post_date, count(*) AS posts
        FROM ({_TOPIC_POSTS}) WHERE created_at IS NOT NULL GROUP BY ALL)
    SELECT *, posts / nullif(baseline, 0) AS lift
    FROM (SELECT *, posts / sum(posts) OVER (PARTITION BY post_date) AS share,
                 (SELECT coalesce(sum(e.posts), 0) / 7 FROM daily e
                  WHERE e.cluster_id = d.cluster_id
                    AND d.post_date - e.post_date BETWEEN 1 AND 7) AS baseline
          FROM daily d)"""

BOARD_TOPIC_MIX = f"""
    SELECT board, cluster_id, n AS posts, n / sum(n) OVER (PARTITION BY board) AS share,
           share / (sum(n) OVER (PARTITION BY cluster_id) / sum(n) OVER ()) AS lift,
           row_number() OVER (PARTITION BY board ORDER BY n DESC, cluster_id)::INTEGER AS rank
    FROM (SELECT board, cluster_id, count(*) AS n FROM ({_TOPIC_POSTS}) GROUP BY ALL)"""

RECENT_CLUSTER_POSTS = """
    SELECT cluster_id,
           row_number() OVER (PARTITION BY cluster_id
                              ORDER BY created_at DESC NULLS LAST, id DESC)::INTEGER AS rank,
           id, created_at, title, post_url
    FROM posts WHERE cluster_id IS NOT NULL QUALIFY rank <= 5"""

TOPIC_LOOKUP = """
    SELECT post_row_id, model_version, k, cluster_id, coalesce(top_terms, '') AS top_terms
    FROM cluster_labels LEFT JOIN cluster_topics USING (model_version, k, cluster_id)"""

CLUSTER_BALANCE = """
    SELECT model_version, k, sum(n)::BIGINT AS posts, (k - count(*))::INTEGER AS empty_clusters,
           CASE WHEN count(*) < k THEN 0 ELSE min(n) END AS min_size, max(n) AS max_size,
           max(n) / sum(n) AS largest_share,
           (ln(sum(n)) - sum(n * ln(n)) / sum(n)) / nullif(ln(k), 0) AS evenness
    FROM (SELECT model_version, k, cluster_id, count(*) AS n FROM cluster_labels GROUP BY ALL)
    GROUP BY model_version, k"""

CLUSTER_TRANSITIONS = """
    SELECT *, posts / sum(posts) OVER (PARTITION BY old_cluster_id) AS share_of_old,
           posts / sum(posts) OVER (PARTITION BY new_cluster_id) AS share_of_new,
           row_number() OVER (PARTITION BY new_cluster_id ORDER BY posts DESC, old_cluster_id) = 1
               AS is_parent
    FROM (SELECT a.cluster_id AS old_cluster_id, b.cluster_id AS new_cluster_id, count(*) AS posts
          FROM cluster_labels a JOIN cluster_labels b USING (post_row_id, model_version)
          WHERE model_version = 'tfidf_svd_v3' AND a.k = 8 AND b.k = 12 GROUP BY ALL)"""

CLUSTERING_AGREEMENT = """
    WITH counts AS (
        SELECT a.model_version AS version_a, a.k AS k_a, b.model_version AS version_b, b.k AS k_b,
               grouping(a.cluster_id, b.cluster_id) AS margin, count(*) AS n
        FROM cluster_labels a JOIN cluster_labels b USING (post_row_id)
        WHERE (a.model_version, a.k) < (b.model_version, b.k)
        GROUP BY a.model_version, a.k, b.model_version, b.k, CUBE (a.cluster_id, b.cluster_id)),
    margins AS (
        SELECT version_a, k_a, version_b, k_b, margin, sum(n) AS total,
               sum(n * (n - 1) / 2) AS pairs,
               if(count(*) = 1, 0, ln(sum(n)) - sum(n * ln(n)) / sum(n)) AS entropy
        FROM counts GROUP BY ALL),
    -- The lists hold the joint cells, run a, run b and the whole, in that order.
    runs AS (
        SELECT version_a, k_a, version_b, k_b, max(total)::BIGINT AS posts,
               list(pairs ORDER BY margin) AS p, list(entropy ORDER BY margin) AS h
        FROM margins GROUP BY ALL HAVING max(total) >= 2)
    SELECT version_a, k_a, version_b, k_b, posts,
           coalesce((p[1] - p[2] * p[3] / p[4])
                    / nullif((p[2] + p[3]) / 2 - p[2] * p[3] / p[4], 0), 1)
               AS adjusted_rand,
           coalesce((h[2] + h[3] - h[1]) / nullif((h[2] + h[3]) / 2, 0), 1) AS mutual_info
    FROM runs"""
