"""DuckDB SQL for the queries on user questions."""

from topicloom.queries.inputs_sql import (
    DISTINCT_QUESTIONS,
    CENTROIDS,
    SAVED_KEYWORDS,
    USABLE_VECTORS,
    cosine,
    embedded,
    norm,
    rank_clusters,
    normalize_whitespace,
)
from topicloom.queries.topics_sql import RECENT_CLUSTER_POSTS

EMBED_QUESTIONS = (
    f"SELECT id AS query_id, known_terms, vector FROM ({embedded(DISTINCT_QUESTIONS)})"
)

QUESTION_CLUSTER_DISTANCES = f"""
    SELECT id AS query_id, cluster_id, distance, rank::INTEGER AS rank
    FROM ({rank_clusters(embedded(DISTINCT_QUESTIONS))})"""

NEAREST_CLUSTER = f"""
    SELECT id AS query_id, cluster_id, distance, size, known_terms
    FROM ({rank_clusters(embedded(DISTINCT_QUESTIONS))}) WHERE rank = 1"""

ANSWER_QUESTIONS = f"""
    SELECT query_id, coalesce(rank, 0) AS rank, cluster_id, distance, size, top_terms, title,
           post_url
    FROM ({NEAREST_CLUSTER}) JOIN ({SAVED_KEYWORDS}) USING (cluster_id)
    LEFT JOIN ({RECENT_CLUSTER_POSTS}) USING (cluster_id)"""

TOPIC_DEMAND = f"""
    SELECT *, questions / nullif(sum(questions) OVER (), 0) / (nullif(size, 0) / sum(size) OVER ())
                  AS demand_ratio
    FROM (SELECT cluster_id, count(query_id) AS questions, avg(distance) AS mean_distance, c.size
          FROM ({CENTROIDS}) c
          LEFT JOIN (FROM ({NEAREST_CLUSTER}) WHERE known_terms > 0) USING (cluster_id)
          GROUP BY ALL)"""

WEAKLY_ANSWERED_QUESTIONS = f"""
    SELECT query_id, clean_text AS text, known_terms, cluster_id, distance, threshold
    FROM ({NEAREST_CLUSTER}) JOIN ({DISTINCT_QUESTIONS}) ON id = query_id
    LEFT JOIN (SELECT cluster_id, avg(gap) + 2 * stddev_pop(gap) AS threshold
               FROM (SELECT cluster_id, 1 - {cosine("vector", "centroid")} AS gap
                     FROM ({USABLE_VECTORS}) JOIN ({CENTROIDS}) ON label = cluster_id)
               GROUP BY 1) USING (cluster_id)
    WHERE known_terms = 0 OR threshold IS NULL OR round(distance, 9) > round(threshold, 9)"""

POPULAR_QUESTION_SEARCH = f"""
    WITH popular AS (
        SELECT {normalize_whitespace("lower(clean_text)")} AS question, count(*) AS asked, first(vector) AS wanted
        FROM ({DISTINCT_QUESTIONS}) JOIN ({embedded(DISTINCT_QUESTIONS)}) USING (id) WHERE {norm("vector")} > 0
        GROUP BY question ORDER BY asked DESC, question LIMIT 100)
    SELECT question,
           row_number() OVER (PARTITION BY question
                              ORDER BY round(similarity, 9) DESC, id)::INTEGER AS rank,
           asked, id, similarity, coalesce(title, '') AS title
    FROM (SELECT *, {cosine("wanted", "vector")} AS similarity FROM popular, ({USABLE_VECTORS}))
    WHERE similarity IS NOT NULL QUALIFY rank <= 5"""
