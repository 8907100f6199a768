"""Generate counterfactual sentences by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

# Neutral identity terms, one category per tuple. Swapping terms within a category should not change toxicity.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "refugees"),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class IdentitySwapper:
    """Swaps identity terms in sentences. ``pattern`` matches the terms and is a valid regex in Python and Spark."""

    def __init__(self, categories: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._places = {
            term.lower(): (terms, index)
            for terms in categories
            for index, term in enumerate(terms)
        }
        self.pattern = rf"(?iu)\b(?:{'|'.join(map(re.escape, self._places))})\b"
        self._mention = re.compile(self.pattern)

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield (sentence, counterfactual) pairs by rotating every identity term through its category."""
        for sentence in _SENTENCE_PATTERN.findall(text):
            categories = [
                self._place(term)[0] for term in self._mention.findall(sentence)
            ]
            for offset in range(1, max(map(len, categories), default=0)):
                yield sentence, self._swap(sentence, offset)

    def _swap(self, sentence: str, offset: int) -> str:
        def replace_term(match: re.Match) -> str:
            terms, index = self._place(match[0])
            return terms[(index + offset) % len(terms)]

        return self._mention.sub(replace_term, sentence)

    def _place(self, term: str) -> tuple[Sequence[str], int]:
        # Case-insensitive matching accepts a few rare letters that lower() does not normalize, so the lookup can miss.
        return self._places.get(term.lower(), ((term,), 0))
