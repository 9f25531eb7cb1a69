"""Word hashes and compact windows against their plain definitions."""

import numpy as np
import pytest

from gazetteer.llm.passages import compact_windows
from gazetteer.llm.words import WORD, word_ids

ODD_TEXTS = ["", " .,", "one", "Ёлка ёлка ab ba aab aba baa", "a_b 12 21 \ud800 x\x00y İstanbul", "no " * 50_000 + "on", "x" * 100_000 + " " + "x" * 99_999]


def test_equal_words_have_equal_ids_wherever_they_stand():
    known = {}
    for text in ODD_TEXTS:
        words, ids = WORD.findall(text.lower()), word_ids(text).tolist()
        assert len(words) == len(ids)
        for word, number in zip(words, ids):
            assert known.setdefault(word, number) == number
    assert len(set(known.values())) == len(known)


@pytest.mark.parametrize("kinds", [3, 2**60])
@pytest.mark.parametrize("least", [1, 2, 9, 21])
def test_windows_hold_the_first_minimum_of_every_stretch(kinds, least):
    values = np.random.default_rng(least).integers(0, kinds, 300, np.uint64)
    start, low, end = compact_windows(values, least)
    found = [p for s, p, e in zip(start.tolist(), low.tolist(), end.tolist()) for _ in range(s, e - least + 1)]
    assert found == [i + int(values[i : i + least].argmin()) for i in range(len(values) - least + 1)]
    assert (np.diff(low) != 0).all()
