"""Derived output tables. Each table is empty until the job that writes it has run."""

from topicloom.sources.tables import MODEL_TERMS, POST_EMBEDDINGS, TableSpec


def _define_result_table(
    name: str, key_ddl: str, value_ddl: str, **layout: str
) -> TableSpec:
    key_columns = tuple(column.split()[0] for column in key_ddl.split(","))
    return TableSpec(
        name, f"{key_ddl}, {value_ddl}", key_columns, derived=True, **layout
    )


# Fitted or imported vectors stored as arrays, so downstream jobs do not need to parse the JSON.
VECTOR_ARRAYS = _define_result_table(
    "vector_arrays", "post_row_id bigint, model_version string", "vector array<double>"
)

# The equivalent for broadcast models: the sparse TF-IDF weights each vector is computed from.
VECTOR_WEIGHTS = _define_result_table(
    "vector_weights",
    "post_row_id bigint, model_version string",
    "term_id array<int>, weight array<double>",
)

# Validated copies of the stored vectors.
VECTORS = TableSpec(
    "vectors",
    "post_row_id bigint, model_version string, vector array<double>",
    POST_EMBEDDINGS.key,
    derived=True,
    partitioned_by="model_version",
)
QUARANTINED_VECTORS = TableSpec(
    "quarantined_vectors",
    f"{POST_EMBEDDINGS.schema}, status string",
    POST_EMBEDDINGS.key,
    derived=True,
)

# Summaries of the latest clustering runs.
CENTROIDS = _define_result_table(
    "centroids",
    "model_version string, k int, cluster_id int",
    "size bigint, mean_vector array<double>, centroid array<double>",
)
NEWEST_POSTS = _define_result_table(
    "newest_posts", "cluster_id int, rank int", "title string, post_url string"
)
REPRESENTATIVES = _define_result_table(
    "representatives",
    "model_version string, cluster_id int, scope string, rank int",
    "id bigint, distance double, title string",
)
TFIDF_REPRESENTATIVES = _define_result_table(
    "tfidf_representatives",
    "cluster_id int, scope string, rank int",
    "id bigint, distance double, title string, snippet string",
)
TOPIC_MAP = _define_result_table(
    "topic_map",
    "model_version string, id bigint",
    "cluster_id int, pc1 double, pc2 double",
)

# Other models.
DOCUMENT_MODELS = TableSpec(
    "document_models", MODEL_TERMS.schema, MODEL_TERMS.key, derived=True
)
DOCUMENT_TOPICS = _define_result_table(
    "document_topics",
    "model_version string, cluster_id int",
    "size bigint, mean_vector array<double>, centroid array<double>, top_terms string",
)
CLASSIFIER_LABELS = _define_result_table(
    "classifier_labels", "cluster_id int", "log_prior double"
)
CLASSIFIER_TERMS = _define_result_table(
    "classifier_terms", "term string", "log_likelihoods array<double>"
)
TOPIC_TERMS = _define_result_table(
    "topic_terms", "topic int, term string", "probability double"
)
POST_MIXTURES = _define_result_table(
    "post_mixtures", "id bigint", "topic int, mixture array<double>"
)

CRAWL_REPORTS = _define_result_table(
    "crawl_reports",
    "run_id bigint",
    "pages bigint, saved bigint, inserted bigint, updated bigint",
)

# Sequence positions of the first and last observation of each post, one table per stream.
UPDATE_MARKS, PAGE_MARKS = (
    _define_result_table(
        name,
        "post_id string",
        "id bigint, first array<bigint>, last array<bigint>",
        ranged_by="id",
    )
    for name in ("update_marks", "page_marks")
)

# Tables maintained by the streaming jobs. Forum post IDs are sequential, so recent posts share an
# ID prefix.
POST_TOPICS = _define_result_table(
    "post_topics",
    "post_id string",
    "update_seq bigint, cluster_id int, distance double",
    ranged_by="pmod(hash(left(post_id, length(post_id) - 4)), shiftleft(1, 26))",
)
MOVING_CENTRES = _define_result_table(
    "moving_centres",
    "cluster_id int",
    "as_of date, sightings bigint, weight double, drift double, centre array<double>",
)
TOPIC_DEMAND = _define_result_table(
    "topic_demand",
    "window_start timestamp_ntz, cluster_id int",
    "questions bigint, mean_distance double",
)
CRAWL_HEALTH = _define_result_table(
    "crawl_health",
    "board string, hour_start timestamp_ntz",
    "requests bigint, failed bigint, rate_limited bigint, saved bigint, empty_pages bigint",
)
ANSWERS = _define_result_table(
    "answers",
    "query_id bigint, rank int",
    "cluster_id int, distance double, size bigint, top_terms string, title string,"
    " post_url string, release int",
)
