"""Secret detection and redaction: a high-recall regex finds candidates, a random forest scores them.

Scanning is a single pass of SQL expressions over the texts, with no shuffle or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.columns import let, null_to_empty, unpack
from peerlake.llm.forest import Forest, fit_forest
from peerlake.llm.secret_features import extract_features
from peerlake.operators.frames import with_column_evaluated_once

MAX_TRAINING_FINDINGS = 20_000
TREES, TREE_DEPTH = 16, 8
MIN_SCORE = 0.5
REDACTION = "[SECRET]"

_CONTEXT_CHARACTERS = 48
_TOKEN_CHAR_PATTERN = r"[\w+/-]"
_OPENING_QUOTE_PATTERN = r"""[ \t]*+["']?+"""
# Match an assigned value, a private key, or a long token that does not look like a plain word.
_SECRET_PATTERNS = (
    rf"""(?<=[:=]){_OPENING_QUOTE_PATTERN}(?!//|-----|(?:Bearer|Basic) )[^\s"'`,;&@]{{6,}}+""",
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,40}-----)?",
    rf"(?={_TOKEN_CHAR_PATTERN}{{16}})(?={_TOKEN_CHAR_PATTERN}*?(?:[0-9]|[a-z][A-Z])|A[KS]IA)"
    rf"{_TOKEN_CHAR_PATTERN}++(?:\.{_TOKEN_CHAR_PATTERN}{{16,}}+){{0,4}}(?:={{1,2}}+(?!\S*?{_TOKEN_CHAR_PATTERN}))?",
)
# A match starts at the delimiter before its value, so a single check rejects most positions.
_CANDIDATE_PATTERN = rf"[^\w+/-](?:{'|'.join(_SECRET_PATTERNS)})"
_VALUE_PREFIX_PATTERN = rf"(?s)\A(?:[:=]{_OPENING_QUOTE_PATTERN}|.)"


def list_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """List candidates for manual labelling: doc_id, path, start, end, value, before, after."""
    df = _with_candidates(documents.select("doc_id", F.col(path).alias("path"), "text"))
    return df.select("doc_id", "path", F.inline("candidates")).drop("gap")


def train_secret_classifier(
    findings: DataFrame, max_findings: int = MAX_TRAINING_FINDINGS
) -> Forest:
    """Train a random forest on labelled `findings` (value, path, before, after, is_secret).

    Samples at most `max_findings` rows by hash. Unlabelled rows are dropped, and other nulls are
    treated as empty strings. With no training data, the model flags every candidate as a secret.
    """
    input_cols = [F.col(name) for name in ("value", "path", "before", "after")]
    label = F.col("is_secret").cast("double").alias("label")
    labelled_df = findings.select(*input_cols, label).dropna(subset="label")
    sample_df = labelled_df.orderBy(F.xxhash64(*input_cols, "label")).limit(
        max_findings
    )
    return fit_forest(
        sample_df.withColumn("features", extract_features(*input_cols)),
        TREES,
        TREE_DEPTH,
    )


def scan_secrets(
    documents: DataFrame,
    forest: Forest,
    path: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `n_candidates`, `secrets` and `redacted`, replacing any columns with those names.

    `secrets` lists the start, end (half-open, in code points) and score of each candidate scoring
    at least `min_score`. `redacted` is the text with those candidates replaced. Null text has no
    candidates and stays null, and a null path is treated as empty. Each row is scanned
    independently, regardless of its length.
    """
    columns = [
        F.struct("*").alias("row"),
        F.col(path).cast("string").alias("path"),
        "text",
    ]
    df = _with_candidates(documents.select(*columns))
    features = F.transform(
        "candidates",
        lambda candidate: extract_features(
            candidate.value, F.col("path"), candidate.before, candidate.after
        ),
    )
    df = df.withColumn("described", features)
    df = with_column_evaluated_once(df, "scores", forest.scores("described"))

    def build_finding(candidate: Column, score: Column) -> Column:
        span_fields = [candidate[name].alias(name) for name in ("start", "end")]
        return F.when(score >= min_score, F.struct(*span_fields, score.alias("score")))

    def redact_candidate(candidate: Column, score: Column) -> Column:
        return F.concat(
            candidate.gap,
            F.when(score >= min_score, REDACTION).otherwise(candidate.value),
        )

    redacted_prefix = F.array_join(
        F.zip_with("candidates", "scores", redact_candidate), ""
    )
    redacted = F.substr(F.concat(redacted_prefix, F.element_at("gaps", -1)), F.lit(2))
    return unpack(
        df,
        F.size("candidates").cast("long").alias("n_candidates"),
        F.array_compact(F.zip_with("candidates", "scores", build_finding)).alias(
            "secrets"
        ),
        F.when(F.col("text").isNotNull(), redacted).alias("redacted"),
    )


def _with_candidates(df: DataFrame) -> DataFrame:
    """Add `candidates`, each with its preceding text as `gap`, and `gaps`, the unmatched text.

    The last element of `gaps` is the text after the final match. Spark's regex extraction returns
    no offsets, so they are derived from match and gap lengths. A space is prepended to the text,
    and included in the first gap, so that a value at offset 0 can match.
    """
    text = F.concat(F.lit(" "), null_to_empty())
    matches = F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    gaps = F.when(F.size("matches") > 0, F.split(text, _CANDIDATE_PATTERN)).otherwise(
        F.array(text)
    )
    lengths = F.transform(
        "matches", lambda match, i: F.length(F.col("gaps")[i]) + F.length(match)
    )

    def parse_match(match: Column, i: Column) -> Column:
        def build_candidate(value: Column) -> Column:
            gap = F.concat(
                F.col("gaps")[i], F.left(match, F.length(match) - F.length(value))
            )
            return F.struct(
                (F.col("ends")[i] - 1 - F.length(value)).alias("start"),
                (F.col("ends")[i] - 1).alias("end"),
                value.alias("value"),
                F.right(gap, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(F.col("gaps")[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
                gap.alias("gap"),
            )

        return let(F.regexp_replace(match, _VALUE_PREFIX_PATTERN, ""), build_candidate)

    df = with_column_evaluated_once(
        with_column_evaluated_once(df, "matches", matches), "gaps", gaps
    )
    df = with_column_evaluated_once(df, "ends", let(lengths, _prefix_sums))
    return with_column_evaluated_once(
        df, "candidates", F.transform("matches", parse_match)
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since repeated array appends are quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, scan_step
    )
