"""Text quality metrics that distinguish prose from lists, spam and markup."""

import numpy as np
import pyarrow as pa

from tierwise.llm import arrays
from tierwise.llm.frames import Columns
from tierwise.llm.texts import NON_WHITESPACE, Spans, Texts

METRIC_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long"
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WORDS = 3

# Matches the first byte of each UTF-8 character.
_UTF8_START_BYTE = r"[^\x80-\xBF]"


def measure(column: pa.Array) -> Columns:
    """Compute the metrics in ``METRIC_FIELDS`` for each text. Null text is treated as empty.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored; ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a word trigram that occurs at least twice in the text.
    """
    texts = Texts.of(column)
    words, lines = texts.words(), texts.lines()
    is_word_char = texts.matches(NON_WHITESPACE) & texts.matches(_UTF8_START_BYTE)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate, _ = find_repeats_per_row(lines.hashes(), lines.owners)
    return {
        "n_words": words.counts,
        "word_chars": count_marked_bytes(is_word_char, texts),
        "n_symbols": count_marked_bytes(texts.matches(SYMBOL_PATTERN), texts),
        "n_lines": arrays.row_sums(has_words, lines.offsets),
        "n_dup_lines": arrays.row_sums(has_words & is_duplicate, lines.offsets),
        "n_repeat_words": arrays.row_sums(_mark_repeated_runs(words), words.offsets),
    }


def count_marked_bytes(mask: np.ndarray, texts: Texts) -> np.ndarray:
    """Count the bytes selected by ``mask`` in each text."""
    return arrays.row_sums(mask, texts.offsets)


def find_repeats_per_row(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each hash occurs earlier in its row, and its total count in that row."""
    codes = (
        pa.array(hashes + arrays.mix64(row_indices))
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Dictionary codes are assigned in order of first appearance.
    is_first = arrays.mark_run_starts(np.maximum.accumulate(codes))
    return ~is_first, np.bincount(codes)[codes]


def _mark_repeated_runs(words: Spans) -> np.ndarray:
    row_indices = words.owners
    starts = arrays.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - REPEAT_WORDS + 1, 0)
    )
    ngram_hashes = arrays.hash_ngrams(words.hashes(), REPEAT_WORDS)[starts]
    _, counts = find_repeats_per_row(ngram_hashes, row_indices[starts])
    is_covered = np.zeros(len(row_indices), bool)
    is_covered[starts[counts > 1, None] + np.arange(REPEAT_WORDS)] = True
    return is_covered
