"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha1

import pyarrow as pa

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row row_hash fact_id words lines size length hash cell turn position target spans "
    "keep_bitmap kept set_id component group value path name fences rejected_in"
).split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we zi".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark, rows, n_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    records = [
        dict(zip(SCHEMA.names, (*row, "en", "web"), strict=False)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        n_partitions
    )


def row_counts(df, *columns):
    """Count the occurrences of each combination of values in ``columns``."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def edge_case_rows():
    common_line = "A line that a good many documents have"
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\r\n\v\f ", "en", "web"),
        (4, "one", "en", None),
        (5, "ONE", None, "web"),
        (6, f"{generate_text(6, 80)}\n{common_line}", "en", "web"),
        (6, f"{generate_text(6, 80)}\n{common_line}", "en", "web"),
        (7, f"  {common_line.upper()}\r\n{generate_text(7, 70)}\n\n", "en", "books"),
        (7, generate_text(70, 30), "en", "books"),
        (None, f"{common_line}\n{generate_text(8, 60)}", "en", "web"),
        (None, None, None, None),
        (9, f"{generate_text(6, 80)}\n{common_line}\n{common_line}", "de", "Web"),
        (-(2**63), "É é K \x00 😀😀 İ   \x85\x1c <|endoftext|> MIT license", "fr", "é"),
        (2**63 - 1, generate_text(10, 60_000), "en", "books"),
        (11, "x" * 30_000, "en", "web"),
        (12, "again " * 3_000, "en", "web"),
        # This is a fake token for testing.
        (
            13,
            f'😀 {generate_text(13, 20)} token = "{sha1(b"made up").hexdigest()}" more',
            "en",
            "web",
        ),
    ]
