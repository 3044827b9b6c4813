"""Text generation helpers and edge-case rows. All test data is synthetic."""

import random
import re


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abdeghilmnorstu", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace `num_edits` randomly chosen words in the text with newly generated ones."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b"),
    (4, "one"),
    (5, generate_text("repeated", 60)),
    (5, generate_text("repeated", 60)),
    (5, generate_text("same id", 60)),
    (None, generate_text("no id", 60)),
    (-(2**63), "🙂 naïve\u00a0İß 漢字 \x00 \u2028 e\u0301 <|endoftext|>"),
    (2**63 - 1, generate_text("long", 30_000)),
    (6, "x" * 100_000),
]
