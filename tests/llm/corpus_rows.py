"""Small made-up documents for the corpus tests: copies, shared passages, nulls, long and odd texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, doc string, kept_text int, score string, lang string"


def documents(seed: int = 0) -> list[tuple]:
    """Rows whose further columns carry names that the operators also use."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Ünïcode", "naïve", "中文字", "a▁b", "x y"]
    passages = [" ".join(draw.choices(words, k=30)) for _ in range(4)]
    lines = ["A shared line of text", "  a shared LINE of text\t", "short", "éééééééééé", "ééééééééé"]
    texts: list[str | None] = [None, "", " \t\n ", "one", "!!! 123", "\n\n", "same words " * 40, "same words " * 41]
    for _ in range(40):
        parts = [" ".join(draw.choices(words, k=draw.randint(1, 60)))]
        parts += draw.choices(passages, k=draw.randint(0, 2)) + draw.choices(lines, k=draw.randint(0, 2))
        draw.shuffle(parts)
        texts.append(draw.choice(["\n", " ", "  ", "\r\n"]).join(parts))
    texts += texts[10:16]  # exact copies
    texts += [" ".join(draw.choices(words, k=20_000)) + " " + passages[0]]
    rows = [(i * 3, text) for i, text in enumerate(texts)]
    draw.shuffle(rows)
    rows += [rows[5], (None, passages[1]), (None, None)]
    return [(i, text, "clash", 1, "clash", None) for i, text in rows]


def order(doc_id: int | None) -> float:
    """Documents without an id come last."""
    return float("inf") if doc_id is None else doc_id
