"""Generate synthetic test text in artificial languages."""

import random

SYLLABLES = {
    "aa": "ka ti mo ra ne su li ko ta mi".split(),
    "bb": "sch ung ei ber keit au ch en ver st".split(),
    "cc": "eau oi é ment que ll on ai ou ç".split(),
}


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate deterministic text from a seed. Texts from different seeds rarely share a five-word shingle."""
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"other{rng.randrange(20)}"
    return " ".join(words)
