"""Build a training mix from raw documents: filter, deduplicate, decontaminate, sanitise and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels``
and ``benchmark`` tables, and fits any models it needs on its input documents. All stages except
the last preserve the input columns, regardless of name, and return no rows for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from topicloom.llm.columns import AliasedRows
from topicloom.llm.decontamination import find_leaks
from topicloom.llm.inputs import read_table, repartition_if_small, trusted_ids
from topicloom.llm.mixing import mix_sources, repeat_rows
from topicloom.llm.near_duplicates import drop_near_duplicates
from topicloom.llm.ngrams import fit_ngram_ratio
from topicloom.llm.pii import sanitise
from topicloom.llm.quality_rules import evaluate_quality
from topicloom.llm.queries import SOURCE_WEIGHTS
from topicloom.session import build_session
from topicloom.sources.scratch import Staging, stage_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows, including null and empty texts. Duplicates pass or fail together."""
    aliased = AliasedRows(repartition_if_small(docs))
    texts_df = aliased.exposing("doc_id", "text")
    model = fit_ngram_ratio(texts_df, trusted_ids(read_table(spark, sf_dir, "labels")))
    return aliased.restore(evaluate_quality(texts_df, model).filter("kept"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (lowest id), plus rows with no words or a null id."""
    return drop_near_duplicates(repartition_if_small(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word n-gram with a benchmark item. Null and empty texts are kept."""
    aliased = AliasedRows(repartition_if_small(docs))
    flagged_df = find_leaks(
        aliased.exposing("text"), read_table(spark, sf_dir, "benchmark")
    )
    return aliased.restore(flagged_df.filter(~col("contaminated")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in ``text`` and update ``n_chars``. Rows without PII pass through unchanged."""
    aliased = AliasedRows(repartition_if_small(docs))
    text = col("sanitised_text")
    has_pii = size("entity_spans") > 0
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(has_pii, length(text)).otherwise(aliased["n_chars"])
    return aliased.restore(
        aliased.update(sanitise(aliased.exposing("doc_id", "text")), **updates)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, numbering repeats in ``copy``. Drop texts with no words."""
    aliased = AliasedRows(repartition_if_small(docs))
    mixed_df = mix_sources(aliased.exposing("doc_id", "text", "source"), SOURCE_WEIGHTS)
    return aliased.restore(repeat_rows(mixed_df), "copy")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output in shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Staging() as staging:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, staging.table(stage(spark, docs, sf_dir))
            staging.free(previous_docs)
        return stage_to_parquet(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="folder with documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="new folder to write the mix to")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
