"""Pure-Python reference implementations of the operators, for lists of (id, text) pairs."""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import combinations

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def sha256_hex(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def sliding_windows(symbols, size):
    return [
        tuple(symbols[start : start + size]) for start in range(len(symbols) - size + 1)
    ]


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def find_duplicate_positions(documents, tokenize, size):
    """Return each document's positions covered by a window that also occurs under a smaller ID."""
    min_rank_by_window = {}
    for doc_id, text in sorted(documents, key=lambda document: rank(document[0])):
        for window in sliding_windows(tokenize(text), size):
            min_rank_by_window.setdefault(window, rank(doc_id))
    return [
        {
            position
            for start, window in enumerate(sliding_windows(tokenize(text), size))
            if min_rank_by_window[window] < rank(doc_id)
            for position in range(start, start + size)
        }
        for doc_id, text in documents
    ]


def positions_to_spans(positions):
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def deduplicate_words(documents, size=50):
    for (doc_id, text), dropped in zip(
        documents, find_duplicate_positions(documents, words, size)
    ):
        kept_words = [
            word for position, word in enumerate(words(text)) if position not in dropped
        ]
        yield doc_id, len(words(text)), len(dropped), positions_to_spans(
            dropped
        ), " ".join(kept_words)


def deduplicate_bytes(documents, size=50):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    for (doc_id, data), dropped in zip(
        encoded, find_duplicate_positions(encoded, bytes, size)
    ):
        kept_bytes = bytes(
            byte for position, byte in enumerate(data) if position not in dropped
        )
        yield doc_id, len(data), positions_to_spans(dropped), kept_bytes


def deduplicate_lines(documents, min_documents=10, keep_first=False):
    def get_line_keys(text):
        return [line.strip(ASCII_WHITESPACE) for line in lower(text).split("\n")]

    doc_freq = Counter(
        key for _, text in set(documents) for key in set(get_line_keys(text)) if key
    )
    first_seen = {}
    for doc_id, text in sorted(documents, key=lambda document: rank(document[0])):
        for i, key in enumerate(get_line_keys(text)):
            first_seen.setdefault(key, (doc_id, i))
    for doc_id, text in documents:
        dropped = [
            i
            for i, key in enumerate(get_line_keys(text))
            if doc_freq[key] >= min_documents
            and not (keep_first and first_seen[key] == (doc_id, i))
        ]
        lines = (text or "").split("\n")
        kept_text = "\n".join(line for i, line in enumerate(lines) if i not in dropped)
        yield doc_id, text and kept_text, dropped, len(lines)


def find_components(documents, size=5, threshold_pct=75):
    """Yield each document's ID, shingle count and component's minimum ID, using all-pairs Jaccard."""
    tokenized = [words(lower(text)) for _, text in documents]
    shingle_sets = [
        set(sliding_windows(tokens, min(size, len(tokens)))) if tokens else set()
        for tokens in tokenized
    ]
    labels = list(range(len(shingle_sets)))
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(documents, shingle_sets, labels):
        member_ids = [
            document[0] for document, other in zip(documents, labels) if other == label
        ]
        yield doc_id, len(shingles), min(member_ids, key=rank)


def compute_contamination(documents, items, size=10):
    """Yield each document's ID, contaminated word positions, matching item IDs and word count."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_window = {}
    for item_id, text in items:
        for window in sliding_windows(
            tokenize(text), min(size, max(len(tokenize(text)), 1))
        ):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    for doc_id, text in documents:
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start, window in enumerate(sliding_windows(tokenize(text), length)):
                if window in item_ids_by_window:
                    matched_positions |= set(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        yield doc_id, sorted(matched_positions), sorted(matched_ids - {None}), len(
            tokenize(text)
        )


def compute_text_metrics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    starts = [
        start
        for start, trigram in enumerate(sliding_windows(tokens, 3))
        if trigram_counts[trigram] > 1
    ]
    repeated = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def unigram_scores(texts, training_texts):
    """Yield total, known and training token counts and add-one log10 probability for each text."""
    counts = Counter(
        token for text in training_texts for token in [*words(lower(text)), None]
    )
    denominator = counts.total() + len(counts) + 1
    for text in texts:
        tokens = [*words(lower(text)), None]
        score = math.fsum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score
