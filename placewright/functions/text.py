"""Hash keys, normalization and tokenization for address text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def address_key(address: Column | str) -> Column:
    """Return the standard address key: the uppercase MD5 hex digest of the raw text."""
    return F.hex(F.unhex(F.md5(address)))


def address_key_sha256(address: Column | str) -> Column:
    """Return the alternative address key: the uppercase SHA-256 hex digest of the raw text."""
    return F.hex(F.unhex(F.sha2(address, 256)))


def normalize_text(text: Column | str) -> Column:
    """Normalize text to lowercase words separated by single spaces, preserving accents."""
    return F.trim(F.regexp_replace(F.lower(text), _WORD_SEPARATOR, " "))


def split_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams (three consecutive code points) of the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))."), 1))


def shape(text: Column | str) -> Column:
    """Return a format mask with `a` for each run of letters and `9` for each digit: `TA5 5NA` becomes `a9 9a`."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), r"\p{N}", "9")
