"""Test that processing very long texts in windows bounds memory usage without changing the results."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillvec.llm import texts
from quillvec.llm.bpe import Encoder
from quillvec.llm.language import count_ngrams
from quillvec.llm.prefix_free import PrefixFreeParser
from quillvec.llm.toxicity import SubwordVectorizer, _count_subwords_by_label
from quillvec.llm.words import Words
from tests.llm.support import generate_text, measure_peak_memory

FRAGMENTS = [
    "the",
    "É",
    "漢字",
    "😀",
    "12",
    "'",
    "re",
    "'s",
    "ll",
    " ",
    " ",
    "  ",
    "\n",
    "\xa0",
    "?!",
]


@pytest.fixture(scope="module")
def readers(vocabulary):
    vectorizer = SubwordVectorizer(np.arange(0, 2**22, 3))
    encoder = Encoder(vocabulary)
    return {
        "toxicity": lambda batch: sorted(zip(*vectorizer.of(batch))),
        "language": lambda batch: sorted(
            zip(*count_ngrams(batch, np.arange(len(batch))))
        ),
        "tokens": encoder.encode,
    }


@pytest.mark.parametrize("name", ["toxicity", "language", "tokens"])
@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
    st.integers(1, 20),
)
def test_result_is_independent_of_window_size(readers, name, batch, window_bytes):
    expected = readers[name](pa.array(batch, pa.string()))
    with patch.object(texts, "WINDOW_BYTES", window_bytes):
        assert readers[name](pa.array(batch, pa.string())) == expected


@pytest.mark.parametrize(
    "name", ["toxicity", "toxicity fit", "language", "tokens", "words", "chunks"]
)
def test_peak_memory_grows_little_beyond_output_size(readers, name):
    def count_subwords(batch: pa.Array) -> list:
        return list(
            _count_subwords_by_label(
                [pa.record_batch({"text": batch, "toxic": [1]})], max_uses=5
            )
        )

    def count_chunks(batch: pa.Array) -> int:
        return sum(
            len(rows)
            for _, (rows, _) in texts.read_in_windows(
                batch, PrefixFreeParser(overlap=4, modulus=48)._cut
            )
        )

    reader = (
        readers
        | {"toxicity fit": count_subwords, "words": Words.of, "chunks": count_chunks}
    )[name]
    passage = generate_text(1, 1000) + " "
    reader(pa.array([passage]))
    shorter, longer = (pa.array([passage * repeats]) for repeats in (500, 1500))
    memory_growth = measure_peak_memory(lambda: reader(longer)) - measure_peak_memory(
        lambda: reader(shorter)
    )
    assert memory_growth < (5 if name in ("tokens", "words") else 0.5) * (
        longer.nbytes - shorter.nbytes
    )
