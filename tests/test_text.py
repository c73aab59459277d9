import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillvec.functions import text
from quillvec.operators.corpus import tokenise_sentences
from quillvec.session import create_local_df
from tests import brute_force

TOKENS_PER_SENTENCE = {
    "Hello, World!": ["hello world"],
    "I don't like a well-made film.": ["i dont like wellmade film"],
    "Good. I agree. Plan B": ["good", "agree", "plan b"],
    "Wait... what?!": ["wait", "", "", "what", ""],
    "pi is 3.14 (roughly)": ["pi is 3", "14 roughly"],
    "ok , ; : fine": ["ok ; fine"],
    "see http://example.com/a_b": ["see http :// example", "com a_b"],
    "Größe ÉTÉ niño": ["größe été niño"],
    "ΟΔΟΣ.ΑΛΛΟΣ": ["οδος", "αλλος"],
    "": [""],
    None: [""],
    "one\ntwo.\n": ["one two"],
    "no\xa0break": ["no break"],
    "end (*)\\.": ["end"],
}


def evaluate(spark, texts, *functions):
    df = create_local_df(spark, [(value,) for value in texts], "text string")
    return [
        column.to_pylist()
        for column in df.select(*(function("text") for function in functions)).toArrow()
    ]


def test_tokenises_example_sentences(spark):
    df = tokenise_sentences(
        create_local_df(spark, enumerate(TOKENS_PER_SENTENCE), "id int, text string"),
        "id",
    )
    expected = [
        (doc_id, sentence_index, sentence.split())
        for doc_id, sentences in enumerate(TOKENS_PER_SENTENCE.values())
        for sentence_index, sentence in enumerate(sentences)
    ]
    assert sorted(map(tuple, df.collect())) == expected


def test_cleaning_preserves_trailing_whitespace_and_nulls(spark):
    assert evaluate(spark, ["Hello, World!", None], text.cleaned) == [
        ["hello world ", None]
    ]


@pytest.mark.parametrize("alphabet", ["a, .", "𝒜🎬\xa0!"])
def test_single_pass_tokeniser_matches_reference_on_all_short_texts(spark, alphabet):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    assert evaluate(spark, texts, text.tokens_of_document) == [
        list(map(brute_force.document_tokens, texts))
    ]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aB7_Σİß,;'\"-.!?()*\\ \t\n\x1c\x85\u3000\u0301🎬", max_size=30),
        min_size=40,
        max_size=40,
    )
)
def test_expressions_match_python_reference(spark, texts):
    expressions = (
        text.tokens_of_document,
        text.cleaned,
        text.sentences,
        text.whitespace_tokens,
    )
    reference_functions = (
        brute_force.document_tokens,
        brute_force.cleaned,
        brute_force.sentences,
        lambda value: value.lower().split(),
    )
    assert evaluate(spark, texts, *expressions) == [
        list(map(function, texts)) for function in reference_functions
    ]


def test_long_texts_and_tokens_are_not_truncated(spark):
    texts = ["word, " * 50_000 + "end", "x" * 200_000, "a," * 50_000]
    assert evaluate(spark, texts, text.tokens_of_document) == [
        list(map(brute_force.document_tokens, texts))
    ]
