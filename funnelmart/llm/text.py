"""Column expressions for tokenization and text metrics that require no shuffle or Python UDF."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
ROW_KEY = ("id_key", "text_key")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which identify a document even if its id is null or duplicated."""
    keys = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.xxhash64(
        "doc_id", sanitize_text()
    )
    return [key.alias(name) for key, name in zip(keys, ROW_KEY, strict=True)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Catalyst may inline a named column's expression into every filter and lambda that references it,
    making processing quadratic in text length. Lambda arguments are not inlined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, treating 0 / 0 as 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def _indices(n: Column) -> Column:
    """Return an array of the integers 0 to ``n`` - 1, or an empty array if ``n`` is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _count_repeat_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, including their first occurrences.

    Each n-gram is packed into one integer, with its hash in the high bits and its position in the low bits.
    Sorting groups the n-grams by hash, and adjacent matches are compared word by word to rule out collisions.
    """
    offsets = range(REPEAT_WINDOW)

    def count_covered_words(mask: Column, keys: Column) -> Column:
        def matches_next(idx: Column) -> Column:
            is_match = keys[idx].bitwiseXOR(keys[idx + 1]).between(0, mask)
            pos = keys[idx].bitwiseAND(mask).cast("int")
            next_pos = keys[idx + 1].bitwiseAND(mask).cast("int")
            for offset in offsets:
                is_match &= tokens[pos + offset] == tokens[next_pos + offset]
            return is_match

        def get_pair_positions(idx: Column) -> Column:
            return F.array(
                *(
                    keys[idx + side].bitwiseAND(mask) + offset
                    for side in (0, 1)
                    for offset in offsets
                )
            )

        repeat_indices = F.filter(_indices(F.size(keys) - 1), matches_next)
        return F.size(
            F.array_distinct(F.flatten(F.transform(repeat_indices, get_pair_positions)))
        )

    def count_with_mask(mask: Column) -> Column:
        def pack_key(pos: Column) -> Column:
            return (
                F.xxhash64(*(tokens[pos + offset] for offset in offsets)).bitwiseOR(
                    mask
                )
                - mask
                + pos
            )

        keys = F.sort_array(
            F.transform(_indices(F.size(tokens) - (REPEAT_WINDOW - 1)), pack_key)
        )
        return let(keys, lambda bound: count_covered_words(mask, bound))

    return let(
        F.pow(2, F.length(F.bin(F.size(tokens)))).cast("long") - 1, count_with_mask
    )


def _count_adjacent_repeats(tokens: Column) -> Column:
    return F.size(F.filter(tokens, lambda word, idx: word == F.get(tokens, idx + 1)))


def _mark_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda parsed: F.regexp_count(parsed["marks"], F.lit(pattern))


# ``lines`` holds non-blank lines. ``marks`` is the shorter text left after removing a-z and ASCII whitespace.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda parsed: F.size(parsed["words"]),
    "word_chars": lambda parsed: F.length(F.concat_ws("", parsed["words"])),
    "n_distinct_words": lambda parsed: F.size(F.array_distinct(parsed["words"])),
    "n_echoed_words": lambda parsed: _count_adjacent_repeats(parsed["words"]),
    "n_repeat_words": lambda parsed: let(parsed["words"], _count_repeat_words),
    "n_lines": lambda parsed: F.size(parsed["lines"]),
    "n_dup_lines": lambda parsed: F.size(parsed["lines"])
    - F.size(F.array_distinct(parsed["lines"])),
    "n_symbols": _mark_counter(SYMBOL_PATTERN),
    "n_capitals": _mark_counter(r"\p{Lu}"),
    "n_digits": _mark_counter(r"\p{Nd}"),
    "n_exclamations": _mark_counter("[!?]"),
    "n_unreadable": _mark_counter(r"[\p{Cc}�]"),
}


def measure_text(text: Column, names: Iterable[str]) -> Column:
    """Return a struct of the named ``MEASURES`` for non-null text, parsing the text only once."""
    parsed = F.struct(
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("marks"),
    )
    return let(
        parsed,
        lambda bound: F.struct(
            *(MEASURES[name](bound).cast("long").alias(name) for name in names)
        ),
    )
