"""Language identification using unigram models over a fixed public subword vocabulary.

All languages share the same subword pieces, each with its own probabilities. The likelihood of a
text is the sum over all its segmentations, computed with the forward algorithm. Texts are
lowercased and each word is prefixed with a space. No piece spans two words, so the likelihood
factorises over words and each distinct word in a batch is scored only once. Words are split
further at byte boundaries that no piece can span, which keeps lattices short for scripts without
spaces.

Training runs expectation maximisation (EM) on the word counts of all labelled documents. Spark
aggregates the expected piece counts, so at most languages x pieces rows are collected to the
driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from chatloom.llm.arrays import lengths_to_offsets, split_words, run_start_mask
from chatloom.llm.documents import valid_text, expand_struct
from chatloom.llm.lattice import Lattice, PieceTrie
from chatloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Probability mass spread uniformly over each language's pieces, so no text has zero probability.
_SMOOTHING = 1e-3
_LATTICE_BYTES = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with ``log_priors`` and one column of piece ``log_probs`` per language."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def train_language_model(
    docs: DataFrame, pieces: Sequence[bytes], iterations: int = 3
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Null texts contribute no words, and duplicate rows are each counted. With no labelled rows, the
    model has no languages. To bound the model size, raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", valid_text().alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    uniform = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32)
    model = LanguageModel(PieceTrie(pieces), list(doc_counts), np.log(priors), uniform)

    with scratch_scope(docs.sparkSession):
        word_counts = materialize(
            labelled.mapInArrow(_count_words, "lang string, word string, n bigint")
            .groupBy("lang", "word")
            .agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            model = _em_step(model, word_counts)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior ``score``.

    Ties are broken by language name. The prediction is ``und`` with score 0 if the text is null or
    contains no letters, or if the model has no languages. Each prediction depends only on that
    row's text. Empty input returns an empty DataFrame.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        # The extra last column is "undetermined", chosen only when all languages are ruled out.
        posteriors = np.column_stack([_posteriors(model, texts), np.zeros(len(texts))])
        has_letter = np.array(pc.match_substring_regex(texts, r"\p{L}"))
        best_idx = np.where(has_letter, posteriors.argmax(axis=1), len(model.languages))
        labels = pa.array([*model.languages, UNDETERMINED]).take(best_idx)
        scores = posteriors[np.arange(len(texts)), best_idx]
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    return expand_struct(docs, predict_language(valid_text()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, word_ids, row_ids = split_words(pc.utf8_lower(batch["text"]))
        langs = batch["lang"].dictionary_encode()
        packed_keys = (
            langs.indices.to_numpy().astype(np.int64)[row_ids] << 32 | word_ids
        )
        keys, counts = np.unique(packed_keys, return_counts=True)
        columns = {
            "lang": langs.dictionary.take(keys >> 32),
            "word": words.take(keys & 0xFFFFFFFF),
        }
        yield pa.record_batch({**columns, "n": counts})


def _build_lattices(
    trie: PieceTrie, words: pa.Array
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Split space-prefixed words into segments and yield word indices and a lattice per chunk."""
    segments, word_ids = trie.stretches(pc.binary_replace_slice(words, 0, 0, " "))
    offsets = lengths_to_offsets(pc.binary_length(segments).to_numpy())
    chunk_starts = np.flatnonzero(
        run_start_mask(offsets[:-1] // _LATTICE_BYTES)
    ).tolist()
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], len(segments)]):
        yield word_ids[chunk], Lattice(trie, segments[chunk])


def _em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration and return the updated model."""

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.log_probs.shape)
        for batch in batches:
            for lang_idx, lang in enumerate(model.languages):
                rows = batch.filter(pc.equal(batch["lang"], lang))
                log_probs = model.log_probs[:, lang_idx]
                weights = rows["n"].to_numpy()
                for word_ids, lattice in _build_lattices(model.trie, rows["word"]):
                    counts[:, lang_idx] += lattice.expected_counts(
                        log_probs, weights[word_ids]
                    )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts.flat[nonzero_idx]})

    partial_counts = word_counts.mapInArrow(e_step, "cell bigint, n double")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(model.log_probs.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    probs = counts / np.maximum(1, counts.sum(axis=0))
    log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(counts))
    return replace(model, log_probs=log_probs.astype(np.float32))


def _posteriors(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return the posterior probability of each language for each text."""
    words, word_ids, row_ids = split_words(pc.utf8_lower(texts))
    word_scores = np.zeros((len(model.languages), len(words)))
    for parent_ids, lattice in _build_lattices(model.trie, words):
        is_first = run_start_mask(parent_ids)
        scores = lattice.log_likelihoods(model.log_probs)
        word_scores[:, parent_ids[is_first]] += np.add.reduceat(
            scores, np.flatnonzero(is_first)
        ).T
    log_joint = np.tile(model.log_priors, (len(texts), 1))
    for lang_idx, log_likelihoods in enumerate(word_scores):
        log_joint[:, lang_idx] += np.bincount(
            row_ids, log_likelihoods[word_ids], len(texts)
        )
    return np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))
