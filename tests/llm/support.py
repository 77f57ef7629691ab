"""Synthetic documents and reference implementations for the corpus operator tests."""

import random
from collections.abc import Hashable, Iterable

import numpy as np
import pyarrow as pa

_SYLLABLES = (
    "an",
    "ber",
    "co",
    "del",
    "é",
    "fi",
    "gor",
    "hu",
    "in",
    "ja",
    "ko",
    "ló",
    "mi",
    "nu",
    "ost",
    "pra",
    "ße",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul ΟΔΟΣ",
    "non\xa0breaking\u2003spaces\x1fand\x85controls\x00here",
    "it's they'll 'd 12345 3.14 ... <|endoftext|> e\u0301 \u0301x",
    "数据没有空格也可以很长" * 40,
    "🙂👩\u200d👩\u200d👧 emoji 🙂",
    "  leading and trailing  \n\n\nblank lines\r\n",
    "a" * 3000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        f"{word.capitalize()}." if rng.random() < 0.1 else word for word in words
    )


def make_documents_df(
    spark, rows: Iterable[tuple[int | None, str | None]], clashing: str = ""
):
    """Build a multi-partition DataFrame of ids and texts, with an extra string column per name in ``clashing``."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in clashing.split()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(3)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode token ids from little-endian uint32 bytes."""
    return np.frombuffer(packed_ids, "<u4").tolist()
