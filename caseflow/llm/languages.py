"""Word-level language identification with support for code-switched text.

Labels are per document, but the model has to learn transitions between languages. It is therefore trained on
sequences spliced together from spans of documents with different labels.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.errors import InvalidSettingError
from caseflow.functions.sql import literal, is_in
from caseflow.llm.arrays import (
    TokenizedTexts,
    chunk_sequences,
    lengths_to_offsets,
    lengths_to_sequence_ids,
)
from caseflow.llm.crf import LanguageModel, extract_normalized_words
from caseflow.llm.records import unwrap_records, wrap_records
from caseflow.llm.tasks import map_texts, with_computed
from caseflow.llm.text_sql import uniform
from caseflow.schema import SEED

UNDETERMINED = "und"

# The full text is labelled in consecutive chunks of this many words.
CHAIN_WORDS = 512

# The model is broadcast and takes 1 MB per language.
MAX_LANGUAGES = 256

# Sequences per training batch, words per sequence, and the probability that a span ends after any given word.
_BATCH_CHAINS = 128
_TRAINING_CHAIN_WORDS = 40
_SPLICE_CHANCE = 1 / 16


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sample size limits and training duration for the language model.

    Attributes:
        documents: Approximate number of documents sampled per language.
        excerpt_chars: Length of the excerpt taken from each document, at a random offset.
        lexicon_words: Number of most frequent sampled words per language to include in the lexicon.
        steps: Number of training batches per language.
    """

    documents: int = 1_000
    excerpt_chars: int = 1_000
    lexicon_words: int = 300
    steps: int = 25
    seed: int = SEED


def _sample_excerpts(
    labelled_df: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    """Collect a language-balanced sample of excerpts. The order is deterministic for the given data and seed."""
    labelled_df = labelled_df.filter("lang IS NOT NULL").selectExpr(
        "doc_id", "string(lang) AS lang", "text"
    )
    counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise InvalidSettingError(
            f"a model can tell at most {MAX_LANGUAGES} languages apart"
        )
    fractions = ", ".join(
        f"{literal(lang)}, {literal(config.documents / count)}"
        for lang, count in counts
    )
    sample_key = f"{uniform(str(config.seed), 'doc_id')} / cast(map({fractions}) AS map<string, double>)[lang]"
    start = f"1 + int({uniform('doc_id')} * greatest(length(text) - {config.excerpt_chars}, 0))"
    excerpts = labelled_df.filter(f"{sample_key} < 1").selectExpr(
        f"{sample_key} AS draw",
        "lang",
        f"make_valid_utf8(substring(text, {start}, {config.excerpt_chars})) AS text",
    )
    return (
        excerpts.orderBy(*excerpts.columns)
        .limit(config.documents * len(counts))
        .toArrow()
    )


def _build_lexicon(
    words: TokenizedTexts, labels: np.ndarray, top_k: int
) -> dict[str, int]:
    languages_by_word = defaultdict(tuple)
    for label in np.unique(labels):
        counts = np.bincount(words.codes[labels == label])
        top_codes = np.argsort(-counts, kind="stable")[:top_k]
        for word in words.vocabulary.take(top_codes[counts[top_codes] > 1]).to_pylist():
            languages_by_word[word] += (label,)
    group_ids = {
        languages: group_id
        for group_id, languages in enumerate(
            sorted(set(languages_by_word.values())), start=1
        )
    }
    return {word: group_ids[languages] for word, languages in languages_by_word.items()}


def _spliced_batches(
    words: TokenizedTexts, labels: np.ndarray, config: LanguageTrainingConfig
) -> Iterator[tuple[TokenizedTexts, np.ndarray]]:
    """Yield batches of sequences spliced from random spans of random languages, with per-word labels."""
    rng = np.random.default_rng(config.seed)
    indices_by_language = np.argsort(labels, kind="stable")
    word_counts = np.bincount(labels)
    positions = np.arange(_BATCH_CHAINS * _TRAINING_CHAIN_WORDS)
    for _ in range(config.steps * len(word_counts)):
        span_ids = np.cumsum(rng.random(len(positions)) < _SPLICE_CHANCE)
        label = rng.integers(len(word_counts), size=span_ids[-1] + 1)[span_ids]
        start = rng.integers(2**40, size=span_ids[-1] + 1)[span_ids]
        sampled_indices = indices_by_language[
            lengths_to_offsets(word_counts)[label]
            + (start + positions) % word_counts[label]
        ]
        vocab_ids, codes = np.unique(words.codes[sampled_indices], return_inverse=True)
        yield TokenizedTexts(
            words.vocabulary.take(vocab_ids),
            codes,
            np.full(_BATCH_CHAINS, _TRAINING_CHAIN_WORDS),
        ), label


def train_language_model(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a model on a bounded sample of rows with ``doc_id``, ``text`` and ``lang``.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages
    and labels every text as undetermined.
    """
    sample = _sample_excerpts(labelled_df, config)
    words = extract_normalized_words(sample["text"].combine_chunks())
    has_words = words.counts > 0
    languages, labels = np.unique(
        sample["lang"].to_numpy()[has_words], return_inverse=True
    )
    labels = np.repeat(labels, words.counts[has_words])
    model = LanguageModel(
        languages.tolist(), _build_lexicon(words, labels, config.lexicon_words)
    )
    model.fit(_spliced_batches(words, labels, config))
    return model


def _label_words(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return language probabilities for each word containing a letter, and the count of such words per text."""
    words = extract_normalized_words(texts)
    if not model.languages or not len(words.codes):
        return np.zeros((0, 1)), np.zeros(len(texts), np.int64)
    return (
        model.probabilities(
            words._replace(counts=chunk_sequences(words.counts, CHAIN_WORDS)[2])
        ),
        words.counts,
    )


def _predict_main_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    probabilities, counts = _label_words(texts, model)
    prob_sums = np.add.reduceat(
        probabilities, lengths_to_offsets(counts)[:-1][counts > 0], dtype=np.float64
    )
    labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    labels[counts > 0], scores[counts > 0] = prob_sums.argmax(axis=1), prob_sums.max(
        axis=1
    ) / prob_sums.sum(axis=1)
    names = pa.array([*model.languages, UNDETERMINED]).take(labels)
    return pa.StructArray.from_arrays(
        [names, pa.array(scores.round(4))], ["lang", "score"]
    )


def _with_language_prediction(documents: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_computed(
        wrap_records(documents, text="text"),
        "guess",
        lambda texts: _predict_main_languages(texts, broadcast_model.value),
        "make_valid_utf8(text)",
        "lang string, score double",
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the main language of the full ``text``, and ``score``, its expected fraction of the words.

    Predictions depend only on the text, and ties go to the first language by name. Null texts and texts without
    letters get 'und' with score 0. Existing columns with either name are overwritten, duplicate rows are
    preserved, and empty input returns no rows.
    """
    return unwrap_records(
        _with_language_prediction(documents, model),
        lang_pred="guess.lang",
        score="guess.score",
    )


def filter_languages(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows, unchanged, whose main language is in ``wanted`` (default: any known) and scores at least ``min_score``.

    A model with no languages cannot classify text, so by default all rows containing a letter are then kept.
    """
    if wanted is None and not model.languages:
        return documents.filter(r"text RLIKE r'\p{L}'")
    language_filter = is_in("guess.lang", model.languages if wanted is None else wanted)
    predicate = f"{language_filter} AND guess.score >= {literal(float(min_score))}"
    return unwrap_records(_with_language_prediction(documents, model).filter(predicate))


def language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the monolingual spans of each text as ``doc_id``, ``first_word``, ``n_words`` and ``lang``.

    Word offsets are zero-based and count only words containing a letter, so a text without letters has no spans.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def extract_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        probabilities, counts = _label_words(batch["text"], broadcast_model.value)
        labels = probabilities.argmax(axis=1)
        doc_indices = lengths_to_sequence_ids(counts)
        span_starts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(doc_indices, prepend=-1)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[span_starts]),
                "first_word": span_starts
                - lengths_to_offsets(counts)[doc_indices[span_starts]],
                "n_words": np.diff(span_starts, append=len(labels)),
                "lang": pa.array(broadcast_model.value.languages, pa.string()).take(
                    labels[span_starts]
                ),
            }
        )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return map_texts(
        texts, extract_spans, "doc_id long, first_word long, n_words long, lang string"
    )
