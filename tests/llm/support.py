"""Test data builders and pure-Python reference implementations of the operators."""

import itertools
import random
import re
import string

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "the and ing er on th st ea ou ly wh ed".split(),
    "bb": "sch ein ung ge ver ü keit ach ie pf ß ö".split(),
    "cc": "при ва ет ко ни ло ста ще ны ра".split(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def document_table(rows) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text[, lang[, source]]) tuples."""
    records = [dict(zip(DOCUMENTS.names, row, strict=False)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return pa.Table.from_pylist(records, DOCUMENTS)


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(document_table(rows)).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' temporary and output columns."""
    common_names = (
        "row",
        "key",
        "count",
        "size",
        "start",
        "label",
        "_slice",
        "_place",
        "_salt",
        "a.b",
    )
    return df.withColumns(dict.fromkeys((*common_names, *extra_names), F.lit("mine")))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, and duplicate IDs and rows."""
    return [
        (1, generate_text(1, 60), "aa", "web"),
        (1, generate_text(1, 60), "aa", "web"),
        (1, generate_text(2, 40), "aa", "web"),
        (2, None, "aa", "web"),
        (3, "", "bb", None),
        (4, " \t\r\n\x0b\x0c ", None, "books"),
        (None, generate_text(1, 60), "aa", "books"),
        (None, None, None, None),
        (-5, generate_text(3, 80, "bb").upper(), "bb", "Books"),
        (
            6,
            generate_text(4, 40_000, "cc") + " " + generate_text(2, 40),
            "cc",
            "émigré",
        ),
        (7, "x" * 3000, None, "web"),
        (8, "x" * 200 + " 12 34\x00 a\u00a0b 😀 e\u0301 İ ΣΑΣ it's", "aa", ""),
        (2**62, generate_text(1, 60) + "\n" + generate_text(1, 60), "aa", "web"),
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, ends, strict=True))


def reference_contamination(rows, items, ngram_size: int = 10) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, hit spans, item IDs) using brute-force n-gram matching."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    lengths = {len(words) for words in ngram_index}
    results = []
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                positions_to_spans(hit_positions),
                item_ids,
            )
        )
    return sort_rows(results)


def reference_repeated_passages(rows, window_size: int = 50) -> list[tuple]:
    """Return (doc_id, removed spans, retained bytes) using an index of all byte windows."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (data[i : i + window_size], doc_id)
            for i in range(len(data) - window_size + 1)
        )
    results = []
    for doc_id, data in texts:
        removed_positions = set()
        for start in range(0 if doc_id is None else len(data) - window_size + 1):
            if min_doc_ids[data[start : start + window_size]] < doc_id:
                removed_positions.update(range(start, start + window_size))
        retained_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        results.append((doc_id, positions_to_spans(removed_positions), retained_bytes))
    return sort_rows(results)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance: int = 2) -> dict[int, frozenset]:
    """Map each unsigned fingerprint to its connected component using all-pairs Hamming distance."""
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in itertools.combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicates(rows) -> list[tuple]:
    """Return (doc_id, unsigned fingerprint, minimum doc_id in its component) for each document."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    components = reference_components(value for _, value in fingerprints)
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    ):
        min_doc_ids[components[value]] = doc_id
    return sort_rows(
        (doc_id, value, min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    )
