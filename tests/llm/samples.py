"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "two words",
    "  leading and  double blanks, trailing too  ",
    "no\xa0break \u2003 wide\u3000 spaces\x85 and\u2028 \u2029 separators \x1c\x1f end\xa0 \n x",
    "It's we'll 'tis DON'T a.b,c 3.14 1,000 ... !!! 's",
    "<|endoftext|> a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "Ünïcödé ΟΔΟΣ İstanbul e\u0301 \u0301 漢字かな 👩\u200d👩\u200d👧 \x00 nul\x00",
    "line\n\nline\r\nline\n \nline\n",
    "x" * 70 + "a " + "x" * 70 + "b " + "y" * 5000,
    "12345 67 #*$%&|<>",
    "a b " * 200,
]

# Two words crafted to collide under the fast word hash, individually and in sequence.
_ONE = "zlnxxmhqaabaebaa "
_OTHER = "ribophkqqocqzcox "
CRAFTED_TEXTS = [_ONE * 13, _OTHER * 13, _ONE * 3 + _OTHER * 3]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row rank size count token tokens line lines number host words content shard sender bundle "
    "stream start length offset ids score lang_pred n_words n_tokens kept component_id label _route"
).split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words_of((text or "").encode().lower().decode())


def generate_random_text(
    rng: random.Random, n_words: int, vocabulary: int = 2000
) -> str:
    digits_to_letters = str.maketrans("0123456789", "aeionrstlm")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def generate_mixed_texts(seed: int = 0) -> dict[int, str | None]:
    """Generate edge-case, typical and very long texts keyed by sparse, unordered 64-bit ids."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, rng.randrange(200)) for _ in range(40)),
        generate_random_text(rng, 30_000),
    ]
    texts += rng.sample(texts, 6)
    doc_ids = rng.sample(range(-50, 500), len(texts) - 2) + [2**63 - 1, -(2**63)]
    rng.shuffle(doc_ids)
    return dict(zip(doc_ids, texts))


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Trailing fields are optional."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def make_dirty_documents_df(spark, rows):
    """Create documents with added duplicates, null-text versions, null ids and conflicting columns."""
    rows = list(rows)
    dirty_rows = [
        *rows[::3],
        *((row[0], None) for row in rows[::4]),
        (None, "no id"),
        (None, None),
    ]
    return make_documents_df(spark, rows + dirty_rows).selectExpr(
        "*", *(f"'x' AS {n}" for n in CONFLICTING_COLUMN_NAMES)
    )


def by_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
