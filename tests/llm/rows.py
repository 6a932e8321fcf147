"""Made-up documents with odd rows, for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, score string"
WORDS = "river stone, Lantern. market quiet window Élan garden; thunder paper copper? maple orbit ßtern 42 x".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "a", "o", "7"]) for _ in range(n))


def documents(n: int = 40, seed: int = 3) -> list[tuple]:
    """Random prose, exact and near copies, nulls, empty and very long texts, repeated rows and ids."""
    rng = random.Random(seed)
    texts = ["\n".join(prose(rng, rng.randrange(1, 40)) for _ in range(rng.randrange(1, 5))) for _ in range(n)]
    texts += [texts[0], texts[1] + " end", texts[2].replace("a", "o", 1), prose(rng, 3) + "\n" + texts[3]]
    texts += [None, "", " \t\n", "word", prose(rng, 6000), "a" * 5000, "\n\n\n", texts[4]]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "clash", None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], rows[0], (None, texts[5], None, None, None, None, None), (None, None, None, "s1", None, None, None)]
