"""DuckDB SQL for the final state of each streaming query after all input is processed."""

from topicloom.queries.inputs_sql import CENTROIDS, embedded, rank_clusters
from topicloom.queries.questions_sql import ANSWER_QUESTIONS, NEAREST_CLUSTER

STREAM_ANSWER_QUESTIONS = ANSWER_QUESTIONS

STREAM_TOPIC_DEMAND = f"""
    SELECT time_bucket(INTERVAL 6 HOUR, asked_at) - to_hours(back) AS window_start, cluster_id,
           count(*) AS questions, avg(distance) AS mean_distance
    FROM ({NEAREST_CLUSTER})
    JOIN (SELECT DISTINCT query_id, asked_at, unnest([0, 6, 12, 18]) AS back FROM questions)
    USING (query_id)
    WHERE known_terms > 0 GROUP BY ALL"""

_LATEST_POST_UPDATES = """
    SELECT post_id AS id, update_seq, clean_text FROM post_updates
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY update_seq DESC) = 1
        AND NOT is_ad AND clean_text <> ''"""

STREAM_ASSIGN_TOPICS = f"""
    SELECT id AS post_id, update_seq, cluster_id, distance
    FROM ({rank_clusters(embedded(_LATEST_POST_UPDATES))}) JOIN ({_LATEST_POST_UPDATES}) USING (id)
    WHERE rank = 1"""

STREAM_CENTROIDS = f"SELECT cluster_id, size, centroid FROM ({CENTROIDS})"
