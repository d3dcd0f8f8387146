"""Small synthetic documents covering typical inputs and edge cases."""

import random

from tests.helpers import make_df

SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Émile \U0001f600  ÉMILE\x0b\x00 ～",
    "12 34 !?",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "id",
    "digest",
    "start",
    "size",
    "least",
    "fingerprint",
    "count",
    "toxic",
    "part",
    "place",
]


def prose(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "ze", "pa", "do", "fi"),
):
    """Generate synthetic text in which short words recur often and long words rarely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, texts):
    return make_df(spark, list(enumerate(texts)), SCHEMA)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_preserves_columns(result, docs):
    assert result.columns[: len(docs.columns)] == docs.columns
    assert {tuple(row) for row in result.select(CONFLICTING_COLUMNS).collect()} == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }
