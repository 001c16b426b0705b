"""Tokenization, character counting and hashtag extraction.

U+0020 is the only word delimiter, and words are not implicitly trimmed, lowercased or normalized.
Null text yields null, except in `bag_of_words_digest`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    sha2,
    shiftright,
    sort_array,
    split,
    substr,
    unhex,
    when,
)

from feedlens.functions.columns import ColumnOrName, as_column

HASHTAG_MARK = "#"
# Sentence punctuation stripped from the end of a hashtag during normalization.
TRAILING_PUNCTUATION = "!.,?:;…"


def _is_only_spaces(text: Column) -> Column:
    return (text != "") & (rtrim(text) == "")


def words(text: ColumnOrName) -> Column:
    """Split the text on spaces, dropping trailing empty tokens.

    Leading and consecutive spaces produce empty tokens. An empty string yields one empty token,
    while a string of only spaces yields none.
    """
    text = as_column(text)
    return when(_is_only_spaces(text), array()).otherwise(split(rtrim(text), " "))


def word_count(text: ColumnOrName) -> Column:
    """Return the size of `words(text)` by counting spaces instead of building the array."""
    text = as_column(text)
    trimmed = rtrim(text)
    n_spaces = octet_length(trimmed) - octet_length(replace(trimmed, lit(" ")))
    return when(_is_only_spaces(text), 0).otherwise(n_spaces + 1)


def char_count(text: ColumnOrName, *, code_points: bool = False) -> Column:
    """Return the length in UTF-16 code units (two for most emoji), or optionally in code points."""
    if code_points:
        return length(text)
    # Only four-byte UTF-8 characters need a surrogate pair, so most texts can skip encoding.
    can_skip_encoding = octet_length(text) - length(text) < 3
    utf16_length = shiftright(octet_length(encode(text, "UTF-16BE")), 1)
    return when(can_skip_encoding, length(text)).otherwise(utf16_length)


def is_hashtag(word: ColumnOrName) -> Column:
    return as_column(word).startswith(HASHTAG_MARK)


def extract_tag(hashtag: ColumnOrName) -> Column:
    """Strip the first `#` from a hashtag to get its grouping key."""
    return substr(hashtag, lit(len(HASHTAG_MARK) + 1))


def tags(text: ColumnOrName) -> Column:
    """Extract all tags in order, including duplicates and the empty tag of a bare `#`."""
    text = as_column(text)
    matches = regexp_extract_all(
        concat(lit(" "), text), lit(f" {HASHTAG_MARK}([^ ]*)"), 1
    )
    return when(~text.contains(HASHTAG_MARK), array()).otherwise(matches)


def normalize_tag(tag: ColumnOrName) -> Column:
    """Strip trailing punctuation from a tag and lowercase it."""
    return lower(rtrim(tag, lit(TRAILING_PUNCTUATION)))


def bag_of_words_digest(text: ColumnOrName, prefix: ColumnOrName) -> Column:
    """Return a 32-byte hash of `prefix` and the text's words, ignoring order but not frequency."""
    hash_input = concat_ws(
        " ", as_column(prefix).cast("string"), sort_array(words(text))
    )
    return unhex(sha2(hash_input, 256))
