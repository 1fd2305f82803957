"""Sample texts for the tests. All are synthetic, including the insults and malformed text."""

from __future__ import annotations

import random

import pyarrow as pa

_SYLLABLES = "ba de fi go lu mé no pra qui re sto tu ver wa ßo".split()
_rng = random.Random(0)
WORDS = sorted(
    {"".join(_rng.choices(_SYLLABLES, k=_rng.randint(1, 4))) for _ in range(3000)}
)
INSULTS = ["nitwit", "dolt", "buffoon", "vile", "wretched"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "One",
    "  two  Words ",
    "ÉCOLE école\u00a0x\u2003 y\u3000\u3000 z\x1c\x85 end\x00",
    "naïve 😀 日本語のテキスト 𠀀\n\n",
    "<s> </s> <unk> <|endoftext|> it's 12,345.67 ▁marked",
    "x" + " " * 1000 + "y",
    "-" * 5001,
    "ab" * 3000,
]


def prose(seed, words=120):
    rng = random.Random(seed)
    sentences = (
        " ".join(rng.choices(WORDS, k=10)).capitalize() for _ in range(words // 10)
    )
    return "".join(sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences)


def replace_random_words(text, count, seed, words=WORDS):
    rng, parts = random.Random(seed), text.split(" ")
    for _ in range(count):
        parts[rng.randrange(len(parts))] = rng.choice(words)
    return " ".join(parts)


def junk(seed):
    words = prose(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 90][seed % 3]


def abuse(seed):
    return replace_random_words(prose(seed), 4, seed, INSULTS)


VERY_LONG_TEXT = prose("long", words=400_000)


def make_documents_df(spark, texts, ids=None):
    """Build a three-partition DataFrame of the texts, numbered from 0 unless ``ids`` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def collect_column_by_id(df, column):
    return df.toArrow().sort_by("doc_id")[column].to_pylist()


def brute_force_components(ids, is_linked):
    """Return the smallest ID in each position's connected component, by comparing all pairs."""
    component_ids, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if is_linked(node, other)}
            unvisited -= neighbors
            component += neighbors
        min_id = min(
            (ids[node] for node in component if ids[node] is not None), default=None
        )
        component_ids |= dict.fromkeys(component, min_id)
    return [component_ids[position] for position in range(len(ids))]
