"""Synthetic text and edge-case documents for the tests."""

import random
import re

DOCS_SCHEMA = "doc_id long, text string"
_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tar", "vé", "on", "ri", "ßu", "de", "pa"]

EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "no break \x00nul 😀 日本語のテキスト"),
    (None, "a text without an id"),
    (None, None),
    (9006, "a row that comes twice"),
    (9006, "a row that comes twice"),
    (9006, "and another text under the same id"),
    (-(2**63), "x" * 5_000),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    """A seeded generator of synthetic words."""

    def word(self) -> str:
        return "".join(self.choices(_SYLLABLES, k=self.randint(1, 4)))

    def words(self, count: int) -> list[str]:
        return [self.word() for _ in range(count)]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            index = self.randrange(len(words))
            words[index : index + 1] = self.choice(
                [[], [self.word()], [self.word(), words[index]]]
            )
        return words
