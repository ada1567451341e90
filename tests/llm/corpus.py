"""Synthetic test corpus. Any low-quality or offensive text is intentional."""

import random
from itertools import product

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    score key n ids shard slot batch high low line_no n_lines n_dropped _dropped _range _size words
    lines votes kept toxic registers fingerprint bucket partner queue first n_tokens row rest
    """.split()

_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mon",
    "su",
    "ter",
    "vä",
    "zo",
    "rin",
    "da",
    "pel",
    "ño",
]
_WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_FREQUENCIES = [1 / (rank + 5) for rank in range(len(_WORDS))]


def sentence(rng: random.Random, n_words: int = 10) -> str:
    """Generate a random sentence from the synthetic vocabulary."""
    return " ".join(rng.choices(_WORDS, _FREQUENCIES, k=n_words)).capitalize() + "."


def generate_text(rng: random.Random, n_sentences: int = 8) -> str:
    """Generate random sentences separated by spaces or newlines."""
    parts = (
        sentence(rng, rng.randint(7, 14)) + rng.choice("  \n")
        for _ in range(n_sentences)
    )
    return "".join(parts).strip()


def replace_random_words(text: str, rng: random.Random, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "a",
    "Two words",
    "two  WORDS ",
    "  leading and   trailing   ",
    "line\r\nends\r\n\r\nline\r\n",
    "ÄÖÜ İ K ǅ stay upper case, but Not These",
    "no break   wide　space   next\x85line \x1c file",
    "😀 𝒳 日本語のテキスト é́ \x00 nul",
    "a ▁marker ▁ in▁the text▁",
    "it's we'll 12345 6.7 <s> </s> <unk> x <|endoftext|>\n <|endoftext|> y",
    "same same same same same",
    "x" * 3_000,
    generate_text(random.Random(0), 3_000),
]


def make_document_rows(texts: list[str | None], first_id: int = 0) -> list[tuple]:
    """Build ``DOCUMENTS_SCHEMA`` rows with non-contiguous ids, some negative by default."""
    sources = ["web", "web", "books", None, "code"]
    return [
        (
            first_id + 3 * index - 9,
            text,
            None,
            sources[index % 5],
            len(text) if text else None,
        )
        for index, text in enumerate(texts)
    ]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
