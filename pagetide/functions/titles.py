"""Normalization, tokenization and pattern extraction for page titles in any Unicode script."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A namespace such as "User_talk:" at the start, and a file extension such as ".jpg" at the end.
NAMESPACE_PATTERN = r"\A[\p{L}_]+:"
EXTENSION_PATTERN = r"\.[A-Za-z][A-Za-z0-9]{1,3}\s*\z"
WORD_PATTERN = r"[\p{L}\p{M}]+"
NUMBER_PATTERN = r"\p{Nd}+"

WORD_PLACEHOLDER = "*"
NUMBER_PLACEHOLDER = "#"

# Common Unicode scripts. Han and Latin come last because they also appear alongside other scripts.
SCRIPTS = "Arabic Cyrillic Devanagari Greek Hangul Hebrew Hiragana Katakana Thai Han Latin".split()

# Maps accented letters in the Latin and Greek blocks to their base letters.
_UNACCENTED_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, [*range(0xC0, 0x400), *range(0x1E00, 0x2000)])
    if letter.islower() and len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}


def normalize_title(title: Column) -> Column:
    """Lowercase a title, strip its namespace, extension and accents, and normalize spacing."""
    stripped = F.lower(
        F.regexp_replace(title, f"{NAMESPACE_PATTERN}|{EXTENSION_PATTERN}", "")
    )
    unaccented = F.translate(
        stripped, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return F.trim(
        F.regexp_replace(
            unaccented, rf"[\s_{WORD_PLACEHOLDER}{NUMBER_PLACEHOLDER}]+", " "
        )
    )


def words(title: Column) -> Column:
    """Tokenize a title into words (sequences of letters)."""
    return F.regexp_extract_all(title, F.lit(WORD_PATTERN), 0)


def detect_script(title: Column) -> Column:
    """Return a title's first match in ``SCRIPTS``, else ``Other``; null if it has no letters."""
    script_matches = (
        F.when(title.rlike(rf"\p{{Is{script}}}"), script) for script in SCRIPTS
    )
    return F.coalesce(*script_matches, F.when(title.rlike(WORD_PATTERN), "Other"))


def mask_numbers(title: Column) -> Column:
    """Replace each number in a title with ``#``."""
    return F.regexp_replace(title, NUMBER_PATTERN, NUMBER_PLACEHOLDER)


def shape(title: Column) -> Column:
    """Replace each word in a title with ``*`` and each number with ``#``, e.g. ``* * (#)``."""
    return mask_numbers(F.regexp_replace(title, WORD_PATTERN, WORD_PLACEHOLDER))


def with_first_word(title_shape: Column, word: Column) -> Column:
    """Replace the first ``*`` in a title shape with ``word``."""
    prefix = F.substring_index(title_shape, WORD_PLACEHOLDER, 1)
    return F.overlay(title_shape, word, F.length(prefix) + 1, 1)


def with_last_word(title_shape: Column, word: Column) -> Column:
    """Replace the last ``*`` in a title shape with ``word``."""
    suffix = F.substring_index(title_shape, WORD_PLACEHOLDER, -1)
    return F.overlay(title_shape, word, F.length(title_shape) - F.length(suffix), 1)
