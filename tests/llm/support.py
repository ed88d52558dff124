"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from stridemill.llm.tables import TABLE_SCHEMAS
from stridemill.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  Two  Words\n",
    "same same same same",
    "same same same same",
    "ÄRGER Ärger ärger İß ſ K",
    "no\xa0break\u2003em\x1cunit\x85next\u2028line",
    "日本語のテキスト 😀👍🏽 e\u0301 \x00 � \U0010ffff",
    "it's I'll 12,345.6 a▁b <s> <0x41> <|endoftext|>  <|endoftext|>x",
]


def generate_text(seed, n_words, vocab_size=3000):
    """Generate text by sampling words from a synthetic vocabulary."""
    rng = random.Random(seed)
    word_rngs = (random.Random(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(
        "".join(r.choices("aeioubdklmnprst", k=r.randint(2, 9))) for r in word_rngs
    )


def documents(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def read_pandas_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pandas()


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(statement).to_arrow_table()


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots
