"""Small test corpora and reference implementations for computing expected results."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from lakeloom.operators.frames import create_small_dataframe
from tests.support import to_multiset

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = """
    score ids n_tokens size count copies kept keep_id digest locator component_id n_shingles removed
    position label target rate row again point a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\x00",
    "İstanbul ΣΑΣ é 漢字 😀",
    "<s> <|endoftext|>x",
    "one",
]


def make_documents(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' own."""
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .select("*", *(lit("x").alias(n) for n in COLLIDING_COLUMNS))
    )


def random_text(seed, num_words):
    """Return a deterministic list of random words. Different seeds give dissimilar texts."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiouhnrst", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def generate_edge_case_texts(count=400):
    """Generate random strings of characters that tokenizers treat specially, plus some very long words."""
    rng = random.Random(1)
    fragments = [
        *"ab ▁\n\t\r'stΣςİé́  　\x85\x1c\x00漢😀1²<|>.",
        "   ",
        "'ll",
        "aaaa",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<s>"]
    long_words = [
        "a" * 5001,
        " " * 700 + "x",
        "ab" * 3000,
        "=" * 999,
        "".join(random_text(0, 5000)),
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)
    ] + long_words


def words_of(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def read_column_by_id(input_dir, table="documents", column="text"):
    """Read one column of a Parquet table into a dict keyed by the ids in its first column."""
    arrow_table = pq.read_table(Path(input_dir, f"{table}.parquet"))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def assert_matches_sql(result_df, input_dir, sql):
    """Assert that the columns and rows match DuckDB's result for `sql` on the input documents and embeddings."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.register(table, pq.read_table(Path(input_dir, f"{table}.parquet")))
    expected = connection.execute(sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
