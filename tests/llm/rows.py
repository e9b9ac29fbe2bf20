"""Texts for the tests, all made up: random words with copies, odd characters and odd lengths."""

import random

ODD_TEXTS = [
    None, "", "   ", "\n\t", "one", "Two words", "ÉCOLE école École", "ſecret KELVIN K", "a" * 5000, "x " * 3000,
    "日本語 テキスト と English", "emoji 😀 😀 end", "\x00 null byte \x00", "▁ block ▁▁",
]


def random_texts(n: int, words: int = 60, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(1, 9))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(1, words))) for _ in range(n)]


def with_copies(texts: list[str], seed: int = 2) -> list[str]:
    """Adds exact copies and copies with one word changed."""
    rng = random.Random(seed)
    out = list(texts)
    for text in rng.choices(texts, k=len(texts) // 2):
        words = text.split(" ")
        if rng.random() < 0.6:
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    return out
