"""Jobs that compute post embeddings."""

from pyspark.sql.functions import col, lit, when

from topicloom.functions.vectors import parse_vector
from topicloom.operators.fitting import fit_embedding, usable_dim
from topicloom.operators.scaling import spread
from topicloom.operators.stored_vectors import TFIDF_SVD, to_embedding_rows
from topicloom.operators.text_models import (
    load_model,
    build_text_model,
    filter_by_version,
)
from topicloom.operators.word_vectors import WORD_MEAN_METHOD, fit_word_vectors
from topicloom.plans.loading import load_full_corpus, select_training_texts
from topicloom.plans.outcome import Outcome, job
from topicloom.plans.saving import save_model
from topicloom.settings import DIM, MODEL_VERSION, VocabularyRule
from topicloom.sources.scratch import Staging, stage_to_parquet
from topicloom.sources.store import Store
from topicloom.sources.tables import MODEL_TERMS, POST_EMBEDDINGS, POSTS, STOP_WORDS

EMBEDDING_COLUMNS = ["post_row_id", "model_version", "method", "dim", "vector"]
EMBEDDING_SCHEMA = "post_row_id bigint, model_version string, method string, dim int, vector array<double>"


@job(EMBEDDING_SCHEMA)
def embed_posts(
    store: Store,
    model_version: str = MODEL_VERSION,
    dim: int = DIM,
    max_terms: int = VocabularyRule.max_terms,
    latest: int | None = None,
) -> Outcome:
    """Fit TF-IDF and SVD on the eligible posts, and save the model with a unit vector per post."""
    with store.update() as draft, Staging(compact=True) as staging:
        texts = select_training_texts(draft.read(POSTS), latest)
        rule = VocabularyRule(max_terms)
        fit = fit_embedding(texts, draft.read(STOP_WORDS), rule, dim, staging)
        embeddings = save_model(draft, model_version, fit.model, fit.rows, TFIDF_SVD)
    report = {"terms": fit.width, "dim": fit.model.dim}
    return Outcome(embeddings.select(EMBEDDING_COLUMNS), report)


@job(EMBEDDING_SCHEMA)
def embed_with_word_vectors(
    store: Store,
    model_version: str = "word_vectors_v1",
    dim: int = 64,
    min_posts: int = VocabularyRule.min_posts,
) -> Outcome:
    """Train word vectors and save each post's normalised mean vector as a separate model version.

    The vocabulary is uncapped: it has every term that occurs in at least ``min_posts`` posts but
    not in most posts. The word vectors are saved in the standard model format, so all other jobs
    can use this version.
    """
    with store.update() as draft, Staging(compact=True) as staging:
        corpus = load_full_corpus(draft, staging, min_posts)
        dim = usable_dim(dim, corpus.width, corpus.width)
        model = build_text_model(
            staging.table(fit_word_vectors(corpus, dim, staging)), corpus.width, dim
        )
        vectors = model.embed_for_saving(spread(corpus.texts), "clean_text")
        embeddings = save_model(draft, model_version, model, vectors, WORD_MEAN_METHOD)
    return Outcome(
        embeddings.select(EMBEDDING_COLUMNS), {"terms": corpus.width, "dim": dim}
    )


@job()
def upsert_embeddings(store: Store, model_version: str = MODEL_VERSION) -> Outcome:
    """Embed all eligible posts with a saved model, without refitting, and upsert the vectors.

    The result is the merged table, with each row's ``action``: replaced, inserted or kept. Vectors
    are much larger than their texts, so the texts are embedded only after the joins.
    """
    with store.update() as draft:
        model = load_model(draft.read(MODEL_TERMS), model_version)
        texts = select_training_texts(draft.read(POSTS))
        existing = draft.read(POST_EMBEDDINGS)
        vectors = model.embed(spread(texts), "clean_text")
        new_embeddings = to_embedding_rows(vectors, model_version, model.dim, TFIDF_SVD)
        upsert_keys = texts.select(col("id").alias("post_row_id"))
        retained = filter_by_version(existing, model_version).join(
            upsert_keys, "post_row_id", "left_anti"
        )
        retained = stage_to_parquet(retained, compact=True)
        merged = retained.unionByName(new_embeddings.drop("vector"))
        draft.replace_version(POST_EMBEDDINGS, model_version, merged)

    existing_keys = filter_by_version(existing, model_version).selectExpr(
        "post_row_id AS id", "true AS had"
    )
    flagged = model.embed(texts.join(existing_keys, "id", "left"), "clean_text")
    upserted = to_embedding_rows(
        flagged, model_version, model.dim, TFIDF_SVD, "had"
    ).select(
        *EMBEDDING_COLUMNS,
        when(col("had"), "replaced").otherwise("inserted").alias("action")
    )
    unchanged = (
        retained.unionByName(existing.filter(col("model_version") != model_version))
        .withColumn("vector", parse_vector(col("vector_json")))
        .select(*EMBEDDING_COLUMNS, lit("kept").alias("action"))
    )
    return Outcome(upserted.union(unchanged), {"dim": model.dim})
