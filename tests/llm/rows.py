"""Documents made up for these tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, part double, bytes string, word string"


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 9))) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Null, empty, blank and very long texts, copies, a repeated row, null ids and sources, columns named like an operator's own."""
    texts = [
        None, "", " \n\t ", prose(40_000, 1), prose(60, 2), prose(60, 2), prose(60, 3).upper(), "one", "one two", "é ß x   y",
        "word " * 500, "<|endoftext|> 'S don't \\", prose(60, 4), prose(300, 5), "a\x0bb\x0cc\x1cd"]
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", None, "clash", 1.0, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, prose(60, 6), "en", "s1", 3, None, None, None, None)]
