"""Sentiment labels and review tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "POS"
NEGATIVE = "NEG"
NEUTRAL = "NEUTRAL"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# English and Vietnamese negations, and intensifiers that may precede the negated word.
NEGATIONS = (
    "not",
    "no",
    "never",
    "hardly",
    "nothing",
    "neither",
    "nor",
    "không",
    "chẳng",
    "chưa",
)
INTENSIFIERS = ("very", "really", "quite", "so", "too", "that", "at all", "rất", "quá")

_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}']"
_NEGATION_PATTERN = (
    rf"(?:(?:{'|'.join(NEGATIONS)}|\p{{L}}+n't) +(?:(?:{'|'.join(INTENSIFIERS)}) +)?)"
)
_TERM_PATTERN = rf"{_NEGATION_PATTERN}?{_WORD_CHAR_PATTERN}++|\p{{So}}"


def review_terms(text: Column) -> Column:
    """Tokenize text into lowercase words and emoji. A negated word, as in "not bad", is one term."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
