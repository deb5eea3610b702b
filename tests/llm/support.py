"""Synthetic documents and pure-Python reference implementations for the corpus operator tests."""

import os
import random
import re
import struct
from fractions import Fraction
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "cell",
    "component_id",
    "counts",
    "digest",
    "document",
    "edition",
    "host",
    "ids",
    "kept",
    "key",
    "layout",
    "line",
    "lines",
    "node",
    "page",
    "place",
    "rank",
    "row",
    "rule",
    "verdict",
    "word",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "  Leading, trailing  and   inner \t white\r\nspace \n\n \n",
    "it's They'RE we'll 12345 3.14 !!! ...",
    "<|endoftext|> a<|endoftext|>b  <|endoftext|>\n<|startoftext|> <|endoftext",
    "no\xa0break \xa0 \xa0 wide\u3000 \u3000space\u2028 \x85 \x1c unit \u200b \u180e \ufeff mark",
    "e\u0301 \u0301 ΟΔΟΣ İstanbul ß 日本語のテキスト 👩‍👩‍👧 \U0001e290\U00011f04 \x00 nul",
    "x" * 5000,
    "la " * 3000,
]


def make_sentence(seed: int, n_words: int) -> str:
    """Generate a single line of random words ending in a period."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return " ".join(words) + "."


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering unusual and very long texts, duplicate rows, and duplicate or null ids."""
    long_text = "\n".join(make_sentence(seed, 100) for seed in range(700))
    duplicates = [(100, "the same row")] * 2
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        *duplicates,
        (100, "another text"),
        (None, "no id"),
    ]


def make_dataframe(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
):
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    extras = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], schema + extras
    ).coalesce(3)


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, 1 if words else 0))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def min_component_ids(ids: list[int], edges: list[tuple[int, int]]) -> list[int]:
    """Return the minimum id in each node's connected component. Edges are pairs of indices."""
    labels = list(ids)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, left in enumerate(fingerprints)
        for b, right in enumerate(fingerprints[:a])
        if (left ^ right).bit_count() <= max_distance
    ]


def drop_near_duplicate_lines(
    texts: list[str], threshold: Fraction = Fraction(4, 5)
) -> list[str]:
    """Drop near duplicates of any earlier line, using brute-force pairwise Jaccard similarity."""
    numerator, denominator = threshold.as_integer_ratio()
    seen_word_sets, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            words = set(WORD.findall(line))
            if not words or not any(
                (numerator + denominator) * len(words & other)
                >= numerator * (len(words) + len(other))
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        results.append("\n".join(retained_lines))
    return results
