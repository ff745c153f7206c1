"""Helpers for building small test corpora. All text is synthetic."""

import random
from importlib.resources import files

from tickwright.sources.local import records_to_df

SYLLABLES = "ka lo mi ter an sul dro ve qui nor bé straß".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "ONE one",
    "naïve café 日本語 😀\x00 end",
    "la " * 700,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "spans",
    "kept",
    "node",
    "score",
    "id",
    "digest",
    "label",
    "version",
)


def random_text(seed, n_words):
    """Generate seeded random words. Different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return records_to_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def documents(spark, texts):
    """Build a multi-partition corpus with conflicting columns, using indexes or keys as IDs."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    docs = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def load_sql(name):
    """Read a SQL statement from the package's ``sql`` directory."""
    return (files("tickwright.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
