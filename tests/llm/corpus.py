"""Small synthetic corpora for tests."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block carried count doc.id fingerprint grade in_target n_words position score shingle "
    "stratum vector weight words _rank _salt"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha",
    "de": "sch ei ung ch be ge ü ver ß keit",
    "nl": "ij oe aa sch ge ui je ver ee lijk",
    "fr": "eau é ou que ment è oi aux ç elle",
    "es": "ción ñ os as ll rr do ez ue í",
}


def generate_text(seed, num_words, language="en"):
    rng = random.Random(f"{seed}{language}")
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_edge_case_rows():
    """Return rows with null, empty, blank, unspaced and long texts, a null ID and a duplicate."""
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "12 345 ... !!"),
        (9004, "É ǅ x\x00y \U0001f600 it's  TWO\n\n\nlines 　 a\x1cb <|endoftext|> "),
        (9005, "ab" * 3000),
        (9006, generate_text("long", 150_000)),
        (None, generate_text("nameless", 50)),
        (2**62, generate_text("twice", 50)),
        (2**62, generate_text("twice", 50)),
    ]


def drop_null_ids(rows):
    return [row for row in rows if row[0] is not None]


def frame(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(rows, schema).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))
