"""Text data for tests. All prose, junk text and insults are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

INSULTS = ("gormwit", "blatherskite", "snöggle")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "data",
    "text_key",
    "row",
    "repeat",
    "node",
    "root",
    "name",
    "score",
    "label",
    "line",
    "lines",
    "fingerprint",
    "component_id",
    "kept",
    "ids",
    "offset",
    "topic",
    "n_tokens",
    "cell",
    "draw",
    "probability",
    "odd.name",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "It's 12 o'clock; we'll see, they've 'r 'l ''s !'s\n\n  é́ İß ǅ   x\u0085\x1c\x00 ",
    "漢字。かな！ 😀😀 ½ Ⅻ ٣ <|endoftext|>",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vel",
    "or",
    "né",
    "dus",
    "pha",
    "wy",
)


def generate_prose(num_words: int, seed: object = 0) -> str:
    """Generate deterministic synthetic text in ten-word sentences."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (index % 10 == 9) for index, word in enumerate(words))


def make_near_duplicate(text: str, num_replacements: int, seed: object = 0) -> str:
    """Return a near-duplicate of the text with randomly selected words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_prose(1, rng.random())
    return " ".join(words)


def make_edge_case_corpus() -> dict[int, str | None]:
    """Build a corpus with duplicated edge cases, a long text with exact and near duplicates, and extreme IDs."""
    long_text = "\n".join(generate_prose(2_000, line_no) for line_no in range(90))
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                make_near_duplicate(long_text, 3),
                generate_prose(40),
                "a" * 20_000,
            ],
            start=-3,
        )
    )
    return {**texts, 2**62: long_text}


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
