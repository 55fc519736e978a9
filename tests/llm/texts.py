"""Small made-up documents with the odd cases that corpora hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def make_documents(seed: int = 5) -> list[tuple]:
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeéñ漢") for _ in range(draw.randint(1, 9))) for _ in range(400)]
    write = lambda n: " ".join(draw.choice(words) for _ in range(n))
    texts = [write(draw.randint(1, 300)) for _ in range(40)]
    passage = write(60)
    texts += [texts[0]] * 12 + [texts[1] + " Tail", texts[1].upper()]
    texts += [write(40) + "\n" + passage + "\n" + write(30) for _ in range(5)]
    texts += [None, "", " \n\t ", "one", "same line here\n" * 80, "x" * 3000, "la " * 900, write(9000), "nul\0byte " * 40]
    rows = [(k, text, "en", [None, "hot", "hot", "b", "c"][k % 5], 0, "clash", "clash") for k, text in enumerate(texts)]
    return rows + [(None, write(80), "en", "b", 0, None, None), (None, None, None, None, None, None, None)]


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    return {row[0]: row[1] or "" for row in rows if row[0] is not None}
