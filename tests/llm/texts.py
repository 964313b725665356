"""Small corpora made up for the tests, with NULLs, empty, repeated and very long texts among them."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, size string, shard string"


def corpus(seed: int = 5) -> list[tuple]:
    """(doc_id, text, lang, and two columns whose names clash with what operators add)."""
    rng = random.Random(seed)
    words = ["the", "of", "and", "in", "Stock", "LOT", "öl", "price", "ware", "no.", "x|y", "a", "it", "moved", "late"]
    texts = [None, "", " ", "\n\n", "one", "One two", " \t edge\x0bcase\n", "ÉCOLE école", "same words here " * 40]
    for i in range(60):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8))]
        if i % 4 == 0:
            lines.insert(1, "  This line is SHARED by many documents ")
        texts.append("\n".join(lines))
    base = [f"w{rng.randint(0, 400)}" for _ in range(120)]
    for i in range(12):  # near copies of one text, each with another word changed
        texts.append(" ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]]))
    texts += [" ".join(base)] + texts[12:20] + [" ".join(rng.choices(words, k=30_000))]
    return [(i * 3, text, rng.choice(["en", "de", None, "xx"]), "kept?", "kept?") for i, text in enumerate(texts)]
