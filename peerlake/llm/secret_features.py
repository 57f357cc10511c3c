"""Feature extraction for the secret scanner's random forest classifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that are common in identifiers, file names and placeholders, but not in random keys.
DICTIONARY = """
    access account address admin api app application assets auth base bucket build cache change
    changeme class client code config connection content context controller count create data
    database date default delete demo dev docs dummy element enter env environ environment error
    event example factory fake false field file find from get group handler header here home host
    http image index input insert internal item key label lib library list load local main manager
    message model module name new node none null number object option order output page pass
    password path placeholder private production project property provider public query read
    redacted remove replace request required resource response result sample secret server service
    session set settings source src static status store string system table test text this time
    todo token true type undefined update url user usr value variable version view with write your
""".split()
# Context keywords that indicate a credential or a benign identifier, respectively.
SECRET_KEYWORDS = """
    apikey auth authorization bearer credential credentials key pass passphrase passwd password
    private pwd secret token
""".split()
BENIGN_KEYWORDS = """
    build checksum commit digest dummy etag example fingerprint guid hash id integrity md order
    placeholder public rev revision sample sha uuid version
""".split()
# Path keywords that indicate sample files or real configuration files, respectively.
SAMPLE_PATH_KEYWORDS = "doc docs example examples fixture fixtures lock mock sample spec test tests".split()
CONFIG_PATH_KEYWORDS = (
    "conf config credentials env ini pem properties secrets settings yaml yml".split()
)

CONTEXT_WORDS = 3


def extract_features(
    value: Column, path: Column, before: Column, after: Column
) -> Column:
    """Build a candidate's feature array from its value, file path and surrounding text."""
    value, path, before, after = (
        F.coalesce(c, F.lit("")) for c in (value, path, before, after)
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    char_class_runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    distinct_bigrams = F.array_distinct(
        F.regexp_extract_all(value, F.lit("(?s)(?=(..))"), 1)
    )
    words_before = F.slice(F.reverse(_split_words(before)), 1, CONTEXT_WORDS)
    words_after = F.slice(_split_words(after), 1, CONTEXT_WORDS)
    features = {
        "length": length,
        "changes of character class": (char_class_runs - 1) / length,
        "different character pairs": F.size(distinct_bigrams) / length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "punctuation": match_ratio("[^A-Za-z0-9]"),
        "dictionary coverage": match_ratio(
            _build_alternation(DICTIONARY), F.lower(value)
        ),
        "path of samples": _contains_any(_split_words(path), SAMPLE_PATH_KEYWORDS),
        "path of settings": _contains_any(_split_words(path), CONFIG_PATH_KEYWORDS),
        "assigned": before.rlike(r"""[:=][ \t]*["']?\z"""),
        "login of a URL": before.endswith(":") & after.startswith("@"),
        "secret cue before": _contains_any(words_before, SECRET_KEYWORDS),
        "harmless cue nearby": _contains_any(
            F.concat(words_before, words_after), BENIGN_KEYWORDS
        ),
    }
    return F.array(*(feature.cast("double") for feature in features.values()))


def _split_words(text: Column) -> Column:
    """Split text into lowercase ASCII words, including at camelCase and snake_case boundaries."""
    spaced = F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " ")
    return F.regexp_extract_all(F.lower(spaced), F.lit("[a-z]+"), 0)


def _contains_any(words: Column, keywords: list[str]) -> Column:
    return F.arrays_overlap(words, F.split(F.lit(" ".join(keywords)), " "))


def _build_alternation(words: list[str]) -> str:
    return "|".join(sorted(words, key=len, reverse=True))
