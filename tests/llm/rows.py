"""Invented documents with odd rows: null, empty, blank, repeated, accented and long texts."""

import random

SCHEMA = "doc_id long, text string, n_tokens string"  # n_tokens clashes with a result column


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    random.seed(seed)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 6))) for _ in range(300)]

    def prose(size: int) -> str:
        return " ".join(random.choices(words, k=size))

    shared = prose(40)
    texts = [None, "", "  \n ", "One", "two Words", "!!! ...", "x" * 300, prose(6000), "中文 字 " * 30,
             "don't <|endoftext|> stop, it's 1,000.5  ok"]
    while len(texts) < n:
        kind = random.random()
        if kind < 0.2:
            texts.append(random.choice(texts))
        elif kind < 0.4:
            texts.append((random.choice(texts) or "").replace(words[3], words[4]) + " " + words[5])
        elif kind < 0.6:
            texts.append(f"{prose(30)}\n{shared}\n{prose(20)}")
        else:
            texts.append(prose(random.randint(1, 200)))
    return [(7 * k, text, "own") for k, text in enumerate(texts)]
