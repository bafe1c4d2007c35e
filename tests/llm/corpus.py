"""Synthetic text generators and simple reference implementations for computing expected results."""

import os
import random
import re
from fractions import Fraction
from itertools import combinations
from pathlib import Path

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id key size node root count row place score kept group n_tokens label features"
    " first leader copy fingerprint chunk digest host path rule verdict turns a.b"
).split()


def documents(*rows):
    """Create a DataFrame of documents with extra columns to expose name collisions.

    Each row is a (doc_id, text) tuple or just the text, in which case its index is the ID.
    """
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return add_conflicting_columns(create_df(DOCS_SCHEMA, *rows))


def add_conflicting_columns(df):
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_words(seed, length, vocab_size=5000):
    """Return a reproducible list of random words."""
    rng = random.Random(seed)
    return [generate_word(rng.randrange(vocab_size)) for _ in range(length)]


def generate_word(seed):
    rng = random.Random(seed)
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))


def text(seed, length):
    return " ".join(generate_words(seed, length))


def edited(words, seed, num_edits):
    """Return the words as a string, with `num_edits` of them replaced by random tokens."""
    words, rng = list(words), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def junk(seed):
    words = generate_words(seed, 40)
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 40][seed % 3]


def lower(value):
    return re.sub("[A-Z]", lambda match: match[0].lower(), value or "")


def split_words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(value))


def get_shingles(tokens, width):
    """Return the distinct n-grams of length `width`.

    A sequence shorter than `width` yields a single shingle, unless it is empty.
    """
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def find_similar_pairs(sets, threshold=Fraction(3, 4)):
    """Return the key pairs whose non-empty sets meet the Jaccard similarity threshold."""
    pairs = combinations(sorted(key for key in sets if sets[key]), 2)
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def expected_components(texts, threshold=Fraction(3, 4), width=5):
    shingle_sets = {
        doc_id: get_shingles(split_words(value), width)
        for doc_id, value in enumerate(texts)
    }
    roots = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, threshold)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    ]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_reference_token_ids(texts, name="word_bpe_49k.json", eos_id=2):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, eos_id]
        for t in texts
    ]
