"""Small test corpora and helpers. All text is synthetic."""

import os
import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tillwatch.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "It's 12.5%  OFF,\n\n  you'll see   ~ a~b\x1c c  　 d\x00e",
    "Größe ÉTÉ ΟΔΟΣ İstanbul J̌ é ́ 日本語のテキスト 🙂👍🏽",
    "<|endoftext|> and <|ENDOFTEXT|>",
    "a" * 30_000,
    "ab " * 5_000,
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def vocabulary_file(filename):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabularies")
    return Path(os.environ["TOKENIZER_DIR"], filename)


def random_words(seed, count, alphabet="aeilnorstdhm"):
    """Return a list of `count` random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def shingles_of(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_components(ids, sets):
    """Return the smallest id in each set's connected component, linking all pairs with Jaccard similarity >= 0.75."""
    components = list(range(len(sets)))
    for i, current_set in enumerate(sets):
        for j in range(i):
            overlap = len(current_set & sets[j])
            if (
                overlap
                and 100 * overlap >= 75 * (len(current_set) + len(sets[j]) - overlap)
                and components[i] != components[j]
            ):
                components = [
                    components[j] if component == components[i] else component
                    for component in components
                ]
    min_ids = {}
    for set_id, component in sorted(zip(ids, components, strict=True)):
        min_ids.setdefault(component, set_id)
    return [min_ids[component] for component in components]


def documents(spark, rows):
    """Create a multi-partition DataFrame from (id, text) pairs, or from texts with their index as the id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def read_parquet_rows(folder, table_name):
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()
