"""Identity terms and counterfactual sentence generation by identity term substitution."""

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

from roadledger.llm.words import ALPHANUMERIC, casefold_text

# Neutral terms for identity groups. Terms in the same tuple can be substituted for each other in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    (
        "black",
        "white",
        "asian",
        "hispanic",
        "arab",
        "african",
        "european",
        "mexican",
        "chinese",
        "indian",
    ),
    (
        "asians",
        "arabs",
        "africans",
        "europeans",
        "mexicans",
        "americans",
        "immigrants",
        "refugees",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
    (
        "christen",
        "muslime",
        "juden",
        "frauen",
        "männer",
        "schwule",
        "lesben",
        "ausländer",
    ),
    (
        "chrétiens",
        "musulmans",
        "juifs",
        "femmes",
        "hommes",
        "homosexuels",
        "lesbiennes",
        "immigrés",
    ),
    (
        "cristianos",
        "musulmanes",
        "judíos",
        "mujeres",
        "hombres",
        "homosexuales",
        "lesbianas",
        "inmigrantes",
    ),
)

SWAPS_PER_TEXT = 3

_SENTENCE_END = re.compile(rb"[.!?\n]+")
_PUNCTUATION_TO_SPACES = bytes(
    value if ALPHANUMERIC[value] else ord(" ") for value in range(256)
)


class IdentitySwapper:
    """Generates counterfactuals for the sentences of a text that contain an identity term."""

    def __init__(self, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        casefolded = [
            [casefold_text(term.encode()) for term in group]
            for group in term_groups
            if len(group) > 1
        ]
        self._others = {
            term: [other for other in group if other != term]
            for group in casefolded
            for term in group
        }

    def pairs(self, text: bytes) -> Iterator[tuple[bytes, bytes]]:
        """Yield deterministic (original, counterfactual) pairs from the sentences that contain identity terms."""
        text = casefold_text(text)
        if not self._mentions_group(text):
            return
        sentences = filter(self._mentions_group, _SENTENCE_END.split(text))
        words = b" ".join(sentences).translate(_PUNCTUATION_TO_SPACES).split()
        seed = crc32(text)
        for variant in range(seed, seed + SWAPS_PER_TEXT):
            replacements = (self._others.get(word, [word]) for word in words)
            yield b" ".join(words), b" ".join(
                candidates[variant % len(candidates)] for candidates in replacements
            )

    def _mentions_group(self, text: bytes) -> bool:
        return not self._others.keys().isdisjoint(
            text.translate(_PUNCTUATION_TO_SPACES).split()
        )
