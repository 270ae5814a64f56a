from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.comparing import assert_rows
from tierwise.llm.blocks import Blocks
from tierwise.llm.census import count_global_keys, lookup_global_counts
from tierwise.llm.texts import Texts


@pytest.mark.parametrize("exact", [True, False])
def test_global_counts_are_correct_with_two_fanout_levels(frame_of, low_limits, exact):
    texts = corpora.generate_random_texts(
        0, 200, ["hot"] * 200 + [f"w{n}" for n in range(400)], 30, " "
    )
    texts += [" " * 600] * 2
    expected = Counter(word for text in texts for word in text.split())
    blocks = Blocks.of(frame_of(texts))
    assert blocks.count > 4 * 4

    def extract_keys(documents):
        return Texts.of(documents["text"]).words().hashes(), None

    def emit_word_counts(block):
        words = Texts.of(block.documents["text"]).words()
        yield {
            "word": words.cut(slice(None)),
            "total": lookup_global_counts(words.hashes(), block, exact),
        }

    counts_df = count_global_keys(blocks, extract_keys, exact)
    assert_rows(
        blocks.map(emit_word_counts, "word string, total long", counts_df).distinct(),
        expected.items(),
    )
    totals_df = counts_df.agg(F.sum("distinct_keys"), F.sum("occurrences"))
    assert_rows(totals_df, [(len(expected), expected.total())])
