"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

Doc = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    row place variant lot ahead slice size shard slot spans kept node component n_removed lines stays score tree
    group offset target count a.b
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def place(doc_id: int | None) -> float:
    """Return the sort key for a document id, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def generate_text(seed: object, length: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return "".join(
        f"w{rng.randrange(vocabulary)}{rng.choice('      é')} " for _ in range(length)
    ).strip()


def mutate_text(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_corpus() -> list[Doc]:
    """Build a corpus of duplicates, near-duplicates and shared passages, plus null, blank, huge, periodic and repeated rows."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    repeated_passage = generate_text("twice", 50)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two  words",
        "two\nwords ",
        "É no break \U0001f3ce️ \x00 nul",
        "é no break \U0001f3ce️ \x00 nul",
        base,
        base,
        base.upper(),
        base.replace(" ", "\t"),
        *(mutate_text(base, num_edits, num_edits) for num_edits in range(1, 9)),
        *(
            f"{generate_text(n, 5 * n)}\n{passage}\n{generate_text(-n, 40)}"
            for n in range(1, 15)
        ),
        f"{repeated_passage} {generate_text('between', 10)} {repeated_passage}",
        "a" * 700,
        "ab " * 900,
        "ab " * 14,
        f"{generate_text('huge', 12_000)} {passage}",
        generate_text("huge", 2500),
        *(generate_text(n, 80, vocabulary=2) for n in range(4)),
        *(generate_text(f"clean {n}", 70) for n in range(5)),
    ]
    ids = random.Random(0).sample(range(-20, 200), len(texts))
    duplicate_doc = (500, generate_text("repeated", 60))
    same_id_docs = [
        (501, f"{generate_text('same id', 50)} left"),
        (501, f"{generate_text('same id', 50)} right"),
    ]
    null_id_docs = [
        (None, base),
        (None, None),
        (None, generate_text("no id", 50)),
        (None, f"{generate_text('no id', 50)} again"),
    ]
    return [
        *zip(ids, texts),
        *[duplicate_doc] * 4,
        *same_id_docs,
        *null_id_docs,
        (2**62 + 1, passage),
    ]


def find_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [min((ids[row] for row in component), key=place) for component in components]
