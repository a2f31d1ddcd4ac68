"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.runtime import create_small_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score row label rank lane number length offset sequence_id rate copies cell set tile tokens size digest failures "
    "kept id_key text_key event n sketch shard start piece word place bucket first segment class_id _position _route"
).split()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int = 120, syllables: str = "ka to mi ra sen lo vu de bar ni"
) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (5, generate_text(6)),
    (None, generate_text(7)),
    (None, None),
    (-(2**63), "Zürich  日本語   😀😀 \x00 nul ￿\u0085 x  \n\n 's <|endoftext|> "),
    (2**63 - 1, generate_text(8, 30_000)),
    (9, "x" * 20_000),
    (10, "spam and eggs " * 3000),
    (11, generate_text(5)),
]


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_small_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = [word.lower() for word in split(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), split(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def uses_python(plan: str) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", plan))
