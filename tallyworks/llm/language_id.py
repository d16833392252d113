"""Language identification for multilingual texts, including the proportion of each language.

Each language is a distribution over the byte trigrams of its words, counted in Spark. A text is modelled as
a mixture in which each word comes from one of a few languages. Expectation-maximisation (EM) estimates their
proportions, and a language is added only if it improves the likelihood by more than a penalty (based on Lui,
Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallyworks.functions.columns import ColumnOrName
from tallyworks.llm.batches import (
    Words,
    iter_chunks,
    find_sorted,
    build_list_array,
    map_texts,
    lengths_to_offsets,
    ranges,
)
from tallyworks.llm.workers import ship_library
from tallyworks.sources.workspace import stage

UNDETERMINED_LANGUAGE = "und"
# Log-likelihood gain required for each additional language, on top of half the log of the text's word count.
LANGUAGE_PENALTY = 12.0
# Cap per-word evidence so that a single word, such as a name or loanword, cannot outweigh the penalty.
MAX_WORD_EVIDENCE = 8.0
SMOOTHING = 0.1
EM_STEPS = 12
# Guards against a wrong label column; the alphabets already bound the trigram count for any corpus size.
MAX_MODEL_CELLS = 100_000_000

_NON_LETTER_PATTERN = r"[^\pL\pM]+"
_RESULT_TYPE = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """A log probability matrix of `languages` (rows) by sorted `trigrams` (columns)."""

    languages: tuple[str, ...]
    trigrams: np.ndarray
    log_probabilities: np.ndarray


def train_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train a trigram profile per `lang` on the full `text`, ignoring rows where either is null."""
    ship_library(docs.sparkSession)
    labelled = docs.select("lang", "text").dropna()
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, trigram int, occurrences double"
    )
    counts = stage(
        partial_counts.groupBy("lang", "trigram").agg(
            F.sum("occurrences").alias("occurrences")
        )
    )
    n_cells = counts.select(count_distinct("lang") * count_distinct("trigram")).first()[
        0
    ]
    if n_cells > MAX_MODEL_CELLS:
        raise ValueError(
            f"{n_cells} pairs of language and trigram are too many to send to every executor"
        )

    counts_table = counts.toArrow()
    languages, rows = np.unique(counts_table["lang"].to_numpy(), return_inverse=True)
    trigrams, columns = np.unique(
        counts_table["trigram"].to_numpy(), return_inverse=True
    )
    matrix = np.full((len(languages), len(trigrams)), SMOOTHING, np.float32)
    matrix[rows, columns] += counts_table["occurrences"].to_numpy()
    return LanguageProfiles(
        tuple(languages), trigrams, np.log(matrix / matrix.sum(axis=1, keepdims=True))
    )


def identify_language(
    profiles: LanguageProfiles, text: ColumnOrName, penalty: float = LANGUAGE_PENALTY
) -> Column:
    """Return a struct with the full text's primary language `lang`, a `score` from 0 to 1, and the `mixture`.

    The mixture lists the selected languages by descending share of words, with ties broken by language
    in byte order. The score is the primary language's share, discounted by the probability that an
    unselected language explains the text instead and by the fraction of out-of-vocabulary trigrams.

    Returns `und` with score 0 and an empty mixture if the text is null or has no letters, or if the
    profiles are empty. The result does not depend on any other row or column.
    """
    broadcast_profiles = SparkSession.active().sparkContext.broadcast(profiles)
    return map_texts(
        lambda texts: _identify_batch(broadcast_profiles.value, texts, penalty),
        text,
        _RESULT_TYPE,
    )


def _tokenize_words(texts: pa.Array) -> Words:
    with_letters = pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    return Words.between_spaces(with_letters).terms(_NON_LETTER_PATTERN)


def _extract_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte trigrams of the space-padded words and the word index of each trigram."""
    lengths = pc.binary_length(words).to_numpy()
    joined = (
        pc.binary_join(build_list_array([len(words)], words), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    data = np.frombuffer(b" " + joined + b" ", np.uint8).astype(np.int32)
    starts = ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)
    return data[starts] << 16 | data[starts + 1] << 8 | data[starts + 2], np.repeat(
        np.arange(len(words)), lengths
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = _tokenize_words(texts)
                trigrams, word_ids = _extract_trigrams(words.distinct)
                encoded = pa.array(trigrams).dictionary_encode()
                occurrences = np.bincount(
                    encoded.indices, np.bincount(words.codes)[word_ids]
                ).astype(np.float64)
                columns = [
                    pa.repeat(language, len(occurrences)),
                    encoded.dictionary,
                    occurrences,
                ]
                yield pa.record_batch(columns, ["lang", "trigram", "occurrences"])


def _word_likelihoods(
    profiles: LanguageProfiles, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's likelihoods relative to its best language, and its fraction of known trigrams."""
    trigrams, word_ids = _extract_trigrams(words)
    encoded = pa.array(trigrams).dictionary_encode()
    columns, known = find_sorted(profiles.trigrams, encoded.dictionary.to_numpy())
    codes = encoded.indices.to_numpy()
    log_probs = np.array(
        [
            np.bincount(word_ids, (row[columns] * known)[codes])
            for row in profiles.log_probabilities
        ]
    )
    # Overlapping trigrams count every byte three times.
    evidence = np.maximum((log_probs - log_probs.max(axis=0)) / 3, -MAX_WORD_EVIDENCE)
    return np.exp(evidence, dtype=np.float32), np.bincount(
        word_ids, known[codes]
    ) / np.bincount(word_ids)


@dataclass(frozen=True)
class _Evidence:
    """Per-language likelihoods and counts of each text's distinct words, stored contiguously by text."""

    likelihoods: np.ndarray
    occurrences: np.ndarray
    words_per_text: np.ndarray

    def total(self, per_word: np.ndarray | int) -> np.ndarray:
        """Sum the per-word values for each text, weighted by occurrence count."""
        return np.add.reduceat(
            per_word * self.occurrences,
            lengths_to_offsets(self.words_per_text)[:-1],
            axis=-1,
        )

    def of_texts(self, mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(mask, self.words_per_text)
        return _Evidence(
            self.likelihoods.compress(word_mask, axis=1),
            self.occurrences[word_mask],
            self.words_per_text[mask],
        )

    def fit(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit the mixture weights (language by text) by EM; also return log-likelihoods. Zero weights stay zero."""
        n_words = self.total(1)
        weights = weights.astype(np.float32)
        for _ in range(EM_STEPS):
            joint = np.repeat(weights, self.words_per_text, axis=1) * self.likelihoods
            weights = self.total(joint / joint.sum(axis=0)) / n_words
        joint = np.repeat(weights, self.words_per_text, axis=1) * self.likelihoods
        return weights, self.total(np.log(joint.sum(axis=0), dtype=np.float64))


def _select_languages(
    evidence: _Evidence, monolingual_loglik: np.ndarray, penalty: float
) -> np.ndarray:
    """Start from the best single language and greedily add the next most prevalent while the gain exceeds the penalty."""
    n_languages = len(monolingual_loglik)
    text_ids = np.arange(monolingual_loglik.shape[1])
    weights = np.eye(n_languages)[:, monolingual_loglik.argmax(axis=0)]
    loglik = monolingual_loglik.max(axis=0)
    min_gain = penalty + np.log(evidence.total(1)) / 2
    full_weights, full_loglik = evidence.fit(
        np.full(monolingual_loglik.shape, 1 / n_languages)
    )
    active = full_loglik > loglik + min_gain
    for size in range(2, n_languages + 1):
        if not active.any():
            break
        selected = weights > 0
        selected[np.where(selected, -1, full_weights).argmax(axis=0), text_ids] = True
        trial_weights, trial_loglik = evidence.of_texts(active).fit(
            selected[:, active] / size
        )
        accepted = trial_loglik > (loglik + min_gain)[active]
        active[active] = accepted
        weights[:, active], loglik[active] = (
            trial_weights[:, accepted],
            trial_loglik[accepted],
        )
    return weights / weights.sum(axis=0)


def _identify_batch(
    profiles: LanguageProfiles, texts: pa.Array, penalty: float
) -> pa.StructArray:
    weights = np.zeros((len(profiles.languages) + 1, len(texts)))
    scores = np.zeros(len(texts))
    words = _tokenize_words(texts)
    if profiles.languages and len(words.distinct):
        likelihoods, coverage = _word_likelihoods(profiles, words.distinct)
        text_ids, codes, occurrences = words.tally()
        nonempty, words_per_text = np.unique(text_ids, return_counts=True)
        evidence = _Evidence(
            likelihoods.take(codes, axis=1),
            occurrences.astype(np.float32),
            words_per_text,
        )
        monolingual_loglik = evidence.total(np.log(evidence.likelihoods)).astype(
            np.float64
        )
        weights[1:, nonempty] = selected = _select_languages(
            evidence, monolingual_loglik, penalty
        )
        other_odds = (
            np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
            * (selected == 0)
        ).sum(axis=0)
        scores[nonempty] = (
            selected.max(axis=0)
            / (1 + other_odds)
            * evidence.total(coverage[codes])
            / evidence.total(1)
        )

    names = pa.array([UNDETERMINED_LANGUAGE, *profiles.languages])
    ranking = np.argsort(-weights.T, axis=1, kind="stable")
    ranked = np.take_along_axis(weights.T, ranking, axis=1)
    mixture = pa.StructArray.from_arrays(
        [names.take(ranking[ranked > 0]), ranked[ranked > 0]], ["lang", "share"]
    )
    columns = [
        names.take(ranking[:, 0]),
        np.minimum(scores, 1),
        build_list_array((ranked > 0).sum(axis=1), mixture),
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "mixture"])
