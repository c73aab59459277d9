"""Text cleaning, sentence splitting and tokenising as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class contents: Unicode whitespace plus U+001C to U+001F, and word characters.
SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD = r"\p{L}\p{N}_"
# Characters removed during cleaning, sentence terminators besides the full stop, and trailing characters to trim.
DELETED_CHARS = "'\"-"
SENTENCE_MARKS = "!?"
TRAILING_CHARS = "()\\.*\n"

_SYMBOL_PATTERN = f"[^{WORD}{SPACE}.]"
_SINGLE_LETTER_PATTERN = f"(?<=[^.])[{WORD}](?=[^{WORD}.])"
_SINGLE_SYMBOL_PATTERN = (
    f"{_SYMBOL_PATTERN}(?!{_SYMBOL_PATTERN})(?:[{SPACE}](?={_SYMBOL_PATTERN}))?"
)
# Single-pass equivalent of cleaning each sentence and splitting it on whitespace. A token is a run
# of word characters or of symbols. Single-character tokens are skipped, except for a letter at the
# very start or end of a sentence. Skipping a token consumes the space after it, so the next token
# sharing that space is kept regardless of its length.
_TOKEN_PATTERN = f"(?=[^{SPACE}.])(?:{_SINGLE_LETTER_PATTERN}|{_SINGLE_SYMBOL_PATTERN})?([{WORD}]++|{_SYMBOL_PATTERN}*+)"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def _strip_deleted_chars(text: Column) -> Column:
    for character in DELETED_CHARS:
        text = _replace(text, character, "")
    return text


def _normalize_sentence_delimiters(text: Column | str) -> Column:
    """Separate sentences with exactly one full stop, with no trailing delimiter."""
    text = _null_to_empty(text)
    for mark in SENTENCE_MARKS:
        text = _replace(text, mark, f" {mark} .")
    return F.rtrim(text, F.lit(TRAILING_CHARS))


def _clean_tokens(lowercase_text: Column) -> Column:
    return F.array_remove(
        F.regexp_extract_all(
            _strip_deleted_chars(lowercase_text), F.lit(_TOKEN_PATTERN), 1
        ),
        "",
    )


def whitespace_tokens(text: Column | str) -> Column:
    """Lowercase the text and split it on whitespace. Null and blank texts produce an empty array."""
    return F.array_remove(F.split(F.lower(_null_to_empty(text)), f"[{SPACE}]"), "")


def cleaned(text: Column | str) -> Column:
    """Lowercase, remove quotes and hyphens, pad symbols with spaces, drop single characters and collapse spaces."""
    text = _strip_deleted_chars(F.lower(text))
    text = F.regexp_replace(text, f"[^{WORD}]+", " $0 ")
    text = F.regexp_replace(text, f"[{SPACE}][^{SPACE}][{SPACE}]", " ")
    return F.regexp_replace(text, r"[ \t-\r]+", " ")


def sentences(text: Column | str) -> Column:
    """Split text into sentences at full stops, exclamation marks and question marks, keeping empty sentences."""
    return F.split(_normalize_sentence_delimiters(text), r"\.")


def tokenize_sentence(sentence: Column | str) -> Column:
    """Return the cleaned tokens of one sentence produced by :func:`sentences`."""
    return _clean_tokens(F.lower(sentence))


def tokens_of_document(text: Column | str) -> Column:
    """Return the cleaned tokens of all sentences in the text, in order."""
    # Pad full stops: lowercasing a Greek sigma depends on context across full stops, but not across spaces.
    padded_text = _replace(_normalize_sentence_delimiters(text), ".", " . ")
    return _clean_tokens(_replace(F.lower(padded_text), " . ", "."))
