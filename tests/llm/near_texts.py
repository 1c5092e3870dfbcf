"""Made-up texts with near copies."""

from __future__ import annotations

from random import Random


def near_texts() -> list[str]:
    """Eight invented texts, each followed by copies with one, two or very many words changed."""
    rng = Random(4)
    word = lambda: "".join(rng.choice("aeioumnrst") for _ in range(6))
    out = []
    for _ in range(8):
        base = [word() for _ in range(200)]
        out.append(" ".join(base))
        for changes in (1, 2, 60):
            copy = list(base)
            for k in rng.sample(range(200), changes):
                copy[k] = word()
            out.append(" ".join(copy))
    return out
