"""Word-level and document-level language identification with a conditional random field (CRF).

Word features are affixes, byte n-grams and a lexicon entry. Learned transitions use neighbouring
words to resolve ambiguous ones while still allowing a language switch mid-sentence. Only
document-level labels are needed: training concatenates snippets into code-switched sequences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from tierwise.llm import arrays
from tierwise.llm.chain_crf import forward_backward
from tierwise.llm.frames import Columns, wrap_original_row, with_computed_columns
from tierwise.llm.texts import ALPHABETIC, Spans, Texts
from tierwise.operators.totals import top_rows
from tierwise.runtime import create_small_dataframe

UNDETERMINED = "und"
# Together with the number of feature buckets, this bounds the size of the model sent to tasks.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_LEXICON_WORDS = 1 << 15
_LEXICON_MIN_COUNT = 3
_GRAM_BYTES = (2, 3)
_AFFIX_BYTES = (3, 4)
_SNIPPET_PATTERN = r"(?:\S{1,40}+\s?){1,16}"
_SNIPPETS_PER_SEQUENCE = 4
_SNIPPETS_PER_STEP = 512
_MIN_STEPS = 40
_LEARNING_RATE = 0.25
_RESULT_FIELDS = "lang_pred string, score double, lang_spans array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class WordFeatures:
    """Weight matrix row indices per distinct word; ``kinds`` maps each token to its word id."""

    kinds: np.ndarray
    whole: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, words: Spans, lexicon: np.ndarray) -> "WordFeatures":
        """Extract features for ``words``. ``lexicon`` is a sorted array of word hashes."""
        word_ids, vocab = _distinct_words(words)
        vocab_spans = vocab.lines()
        # The line feeds between words act as word boundary markers.
        windows = arrays.sliding_uint64(np.concatenate([vocab.data[-1:], vocab.data]))
        ngrams = [
            _feature_bucket(windows[: len(vocab.data)], size, size)
            for size in _GRAM_BYTES
        ]
        for size, buckets in zip(_GRAM_BYTES, ngrams):
            for end_offset in range(size - 2):
                buckets[vocab_spans.ends - end_offset] = 0

        word_features = []
        for size in _AFFIX_BYTES:
            sizes = np.minimum(vocab.lengths, size)
            word_features.append(
                _feature_bucket(windows[vocab_spans.starts + 1], sizes, 10 + size)
            )
            word_features.append(
                _feature_bucket(windows[vocab_spans.ends + 1 - sizes], sizes, 20 + size)
            )
        lexicon_ids = pc.index_in(vocab_spans.hashes(), pa.array(lexicon)).fill_null(
            len(lexicon)
        )
        word_features.append(lexicon_ids.to_numpy() + (1 << _BUCKET_BITS))
        return cls(word_ids, np.array(word_features), np.array(ngrams), vocab.offsets)

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Return the log potential of each language for each word."""
        byte_scores = sum(weights.take(rows, axis=0) for rows in self.grams)
        scores = arrays.row_sums(byte_scores, self.gram_offsets)
        scores += sum(weights.take(rows, axis=0) for rows in self.whole)
        return np.ascontiguousarray(scores.T).take(self.kinds, axis=1)

    def gradient(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        """Backpropagate emission errors to a weight matrix with ``num_features`` rows."""
        rows = np.concatenate([self.whole.ravel(), self.grams.ravel()])
        word_ids = np.arange(self.whole.shape[1])
        byte_word_ids = np.repeat(word_ids, np.diff(self.gram_offsets))
        row_word_ids = np.concatenate(
            [*[word_ids] * len(self.whole), *[byte_word_ids] * len(self.grams)]
        )
        word_errors = (np.bincount(self.kinds, error) for error in errors)
        return np.stack(
            [
                np.bincount(rows, error[row_word_ids], num_features)
                for error in word_errors
            ],
            axis=1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF with ``weights[feature, language]`` and ``transitions[language, next]``."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, column: pa.Array) -> Columns:
        """Compute the output columns of ``identify_languages`` for one batch of texts."""
        is_scorable = pc.and_(
            pc.match_substring_regex(column, r"\pL"), bool(self.languages)
        )
        texts = Texts.of(
            column.take(pc.if_else(is_scorable, np.arange(len(column)), None))
        )
        words = texts.words(ALPHABETIC)
        doc_indices = words.owners
        emissions = WordFeatures.of(words, self.lexicon).emissions(self.weights)
        is_start = arrays.mark_run_starts(doc_indices)
        marginals = forward_backward(emissions, self.transitions, is_start).marginals()
        shares = arrays.row_sums(marginals.T.astype(float), words.offsets)
        shares /= np.maximum(words.counts, 1)[:, None]

        names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=0)
        run_starts, run_lengths = arrays.run_bounds(
            arrays.mark_run_starts(doc_indices, labels)
        )
        doc_offsets = texts.offsets[doc_indices[run_starts]]
        spans = arrays.to_struct_column(
            lang=names.take(labels[run_starts]),
            start=words.starts[run_starts] - doc_offsets,
            end=words.ends[run_starts + run_lengths - 1] - doc_offsets,
        )
        return {
            "lang_pred": names.take(
                np.where(words.counts, shares.argmax(axis=1), len(names) - 1)
            ),
            "score": shares.max(axis=1).round(4),
            "lang_spans": arrays.to_list_column(
                np.searchsorted(run_starts, words.offsets), spans
            ),
        }


def fit_language_model(
    labelled: DataFrame, max_snippets: int = 16_000, epochs: int = 2
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The model is fitted on a sample of at most ``max_snippets`` distinct 16-word snippets, taken
    from anywhere in the texts and stratified evenly by language. Sampling depends only on the
    texts, so duplicate rows, ids and partitioning do not affect it. If there are no usable rows,
    the model has no languages.
    """
    sample = _sample_snippets(labelled, max_snippets)
    languages = sorted(pc.unique(sample["lang"]).to_pylist())
    word_ids, vocab = _distinct_words(Texts.of(sample["text"]).words(ALPHABETIC))
    counts = np.bincount(word_ids)
    top_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    lexicon = np.sort(
        vocab.lines().hashes()[top_ids[counts[top_ids] >= _LEXICON_MIN_COUNT]]
    )

    num_labels = max(len(languages), 1)
    weights = np.zeros(((1 << _BUCKET_BITS) + len(lexicon) + 1, num_labels), np.float32)
    model = LanguageModel(
        tuple(languages),
        lexicon,
        weights,
        np.zeros((num_labels, num_labels), np.float32),
    )
    if languages:
        _train(model, sample, epochs)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, computed only from the full ``text``.

    The prediction is the language with the largest expected share of the words, and the score is
    that share; ties are broken by language name. Spans are the UTF-8 byte offsets of each
    single-language segment. A text that is null or has no letters gets ``und``, score 0 and no
    spans, as does every text if the model has no languages. Empty input gives an empty result.
    """
    return with_computed_columns(documents, model.label, _RESULT_FIELDS)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the original rows whose predicted language has a score above ``min_score``."""
    labelled = identify_languages(wrap_original_row(documents), model)
    return labelled.filter(col("score") > min_score).select("original.*")


def _sample_snippets(labelled: DataFrame, max_snippets: int) -> pa.Table:
    """Sample snippets in hash order, downsampling documents first to avoid shuffling the corpus."""
    labelled = labelled.select(col("lang").cast("string"), "text").dropna(
        subset=["lang"]
    )
    lang_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    quota = max(max_snippets // max(len(lang_counts), 1), 1)
    strides = create_small_dataframe(
        labelled.sparkSession,
        [(lang, -(-count // quota)) for lang, count in lang_counts],
        "lang string, stride long",
    )
    snippets = (
        labelled.join(broadcast(strides), "lang")
        .filter(pmod(xxhash64("text"), "stride") == 0)
        .select(
            "lang",
            explode(regexp_extract_all("text", lit(_SNIPPET_PATTERN), 0)).alias("text"),
        )
        .filter(col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn("lot", xxhash64("text", "lang"))
    )
    sampled = top_rows(snippets, ["lot", "text"], quota, ["lang"])
    shuffled = sampled.select("lang", "text", xxhash64("lot").alias("lot"))
    return shuffled.toArrow().sort_by("lot")


def _train(model: LanguageModel, sample: pa.Table, epochs: int) -> None:
    """Maximise the conditional likelihood of concatenated snippets with AdaGrad, in place."""
    batches = []
    for start in range(0, len(sample), _SNIPPETS_PER_STEP):
        snippets = sample.slice(start, _SNIPPETS_PER_STEP)
        words = Texts.of(snippets["text"]).words(ALPHABETIC)
        labels = pc.index_in(snippets["lang"], pa.array(model.languages)).to_numpy()[
            words.owners
        ]
        is_start = arrays.mark_run_starts(words.owners // _SNIPPETS_PER_SEQUENCE)
        batches.append((WordFeatures.of(words, model.lexicon), labels, is_start))

    params = (model.weights, model.transitions)
    squared_grad_sums = [np.ones_like(param) for param in params]
    for step in range(max(epochs * len(batches), _MIN_STEPS)):
        features, labels, is_start = batches[step % len(batches)]
        posterior = forward_backward(
            features.emissions(model.weights), model.transitions, is_start
        )
        emission_errors = posterior.marginals()
        transition_errors = posterior.expected_moves()
        emission_errors[labels, np.arange(len(labels))] -= 1
        non_starts = np.flatnonzero(~is_start)
        np.subtract.at(
            transition_errors, (labels[non_starts - 1], labels[non_starts]), 1
        )
        gradients = (
            features.gradient(emission_errors, len(model.weights)),
            transition_errors,
        )
        for param, squared_grad_sum, gradient in zip(
            params, squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            param -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)


def _distinct_words(words: Spans) -> tuple[np.ndarray, Texts]:
    """Dictionary-encode words, returning each token's word id and the lowercase text of each id."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    token_indices = np.empty(len(encoded.dictionary), np.int64)
    token_indices[word_ids] = np.arange(len(word_ids))
    return word_ids, Texts.of(pc.utf8_lower(words.cut(token_indices).cast(pa.string())))


def _feature_bucket(
    windows: np.ndarray, size: int | np.ndarray, namespace: int
) -> np.ndarray:
    """Hash the first ``size`` bytes of each 8-byte window to a bucket, salted by ``namespace``."""
    keys = windows << np.asarray(64 - 8 * size, np.uint64) | np.uint64(namespace)
    return (arrays.mix64(keys) >> (64 - _BUCKET_BITS)).view(np.int64)
