"""Identify a text's language by cross-parsing it against a labelled sample of each language.

A text is greedily split into the longest phrases that also occur in a language's sample. With ``c``
phrases and a sample of ``n`` bytes, ``c * log2(n)`` estimates the bits needed to encode the text
given that language (Ziv and Merhav, 1993). The language with the shortest code length is predicted.
"""

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lit, row_number, xxhash64

from topicloom.errors import TopicloomError
from topicloom.functions.batches import arrow_batch_udf
from topicloom.llm.arrays import slice_by_bytes
from topicloom.llm.columns import AliasedRows, find_matches
from topicloom.llm.suffix_automata import PADDING, SuffixAutomaton
from topicloom.operators.scaling import top_n
from topicloom.settings import SEED
from topicloom.sources.scratch import Staging

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Texts are split into lanes of this many bytes for vectorised parsing. Each lane starts a new
# phrase, which adds the same cost for every language.
LANE_BYTES = 256
_BATCH_BYTES = 4 << 20
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))

LanguageModels = dict[str, SuffixAutomaton]


@dataclass(frozen=True)
class SamplingConfig:
    """Training sample limits: each model uses at most ``passages * passage_chars`` characters."""

    documents: int = 400
    passages: int = 400
    passage_chars: int = 160
    # The models are broadcast, at about 1.5 MB per language with the defaults.
    max_languages: int = 200
    seed: int = SEED


def fit_languages(
    labelled_docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> LanguageModels:
    """Build one suffix automaton per ``lang`` from a seeded sample of ``text`` passages.

    Passages are taken round-robin from any position in the sampled documents. Rows with a null
    language or no letters are ignored, and identical texts are deduplicated. The sample is limited
    before the shuffle, so a dominant language does not become a hot key.
    """
    valid_docs = labelled_docs.select("lang", "text", "doc_id").filter(
        col("lang").isNotNull() & col("text").rlike(LETTER)
    )
    seed = lit(config.seed)
    sampled_docs = top_n(
        valid_docs, config.documents, ["lang"], [xxhash64(seed, "doc_id"), "text"]
    )
    chunks = find_matches(col("text"), f"(?s).{{1,{config.passage_chars}}}")
    random_order = [xxhash64(seed, "passage"), "passage"]
    passages = (
        sampled_docs.select(
            "lang", xxhash64("text").alias("text_key"), explode(chunks).alias("passage")
        )
        .filter(col("passage").rlike(LETTER))
        .distinct()
        .withColumn(
            "turn",
            row_number().over(
                Window.partitionBy("lang", "text_key").orderBy(*random_order)
            ),
        )
    )

    def build_automaton(sample: pa.Table) -> pa.Table:
        text = b"".join(
            _normalise_texts(sample.sort_by("rank")["passage"].combine_chunks())
        )
        automaton = pickle.dumps(vars(SuffixAutomaton.of(text)))
        return pa.table({"lang": sample["lang"][:1], "automaton": [automaton]})

    with Staging() as staging:
        samples = staging.table(
            top_n(passages, config.passages, ["lang"], ["turn", *random_order])
        )
        if samples.select("lang").distinct().count() > config.max_languages:
            raise TopicloomError(
                f"there are more than {config.max_languages} languages"
            )
        automata = samples.groupBy("lang").applyInArrow(
            build_automaton, "lang string, automaton binary"
        )
        return {
            lang: SuffixAutomaton(**pickle.loads(pickled))
            for lang, pickled in sorted(automata.collect())
        }


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, using only the full text and without a shuffle.

    The score is the predicted language's ``2 ** -bits``, normalised over all languages. The result
    is ``und`` with a score of 0 if the text is null or has no letters, or if there are no models.
    Ties go to the first language in code point order. Identical texts get identical results.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        {lang: vars(models[lang]) for lang in sorted(models)}
    )

    @arrow_batch_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages = np.array([*broadcast_models.value, UNDETERMINED], object)
        automata = [
            SuffixAutomaton(**fields) for fields in broadcast_models.value.values()
        ]
        best_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for batch in slice_by_bytes(texts, _BATCH_BYTES) if automata else ():
            bits = _code_lengths(texts[batch], automata)
            has_letters = pc.match_substring_regex(texts[batch], LETTER).to_numpy(False)
            best_indices[batch] = np.where(has_letters, bits.argmin(axis=0), -1)
            scores[batch] = has_letters / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(languages[best_indices], pa.string()), scores],
            ["lang_pred", "score"],
        )

    aliased = AliasedRows(docs)
    predictions = aliased.rows.withColumn("found", predict(aliased.text())).select(
        "*", "found.*"
    )
    return aliased.restore(predictions, "lang_pred", "score")


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lower-case each text, split on ASCII non-letters and follow each word with one space."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join(text.translate(_NON_LETTERS_TO_SPACES).split()) + b" "
        for text in lowered
    ]


def _code_lengths(texts: pa.Array, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Estimate the code length in bits for each language (row) and text (column)."""
    padded = [
        text + bytes([PADDING]) * (-len(text) % LANE_BYTES)
        for text in _normalise_texts(texts)
    ]
    lane_offsets = np.cumsum([0, *map(len, padded[:-1])]) // LANE_BYTES
    lanes = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, LANE_BYTES).T.copy()
    return np.array(
        [
            np.add.reduceat(automaton.count_phrases(lanes), lane_offsets)
            * np.log2(automaton.length)
            for automaton in automata
        ]
    )
