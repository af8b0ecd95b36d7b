import numpy as np
import pyarrow as pa
import pytest

from wardbook.llm.words import ngrams, words


@pytest.mark.parametrize("texts", [[], [None], ["", ""], ["one"], ["one two"], ["one", "two three"], ["a b c", None, "d e"],
                                   ["a b c d e f"], ["a b", "c d", "e f"]])
def test_ngrams_of_batches_with_few_words(texts):
    grams, first = ngrams(words(pa.array(texts, pa.string())), 5)
    counts = [len((t or "").split()) for t in texts]
    assert np.diff(first).tolist() == [max(n - 4, min(n, 1)) for n in counts]
    assert len(grams) == first[-1]
    for i, text in enumerate(texts):  # alone or beside others, a text has the same grams
        alone, _ = ngrams(words(pa.array([text, "x y z u v w q"], pa.string())), 5)
        assert alone[:first[i + 1] - first[i]].tolist() == grams[first[i]:first[i + 1]].tolist()
