"""Small synthetic corpora and reference implementations of logic shared by the operators."""

import random
from pathlib import Path

import duckdb

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "nul\0inside and a tab\there",
    "no\xa0break\u2003em\u3000wide\x85next\x1cfile",
    "Ünïcödé ΣΑΣ İstanbul e\u0301 😀 中文没有空格",
    "x" * 30_000,
]


def random_text(seed, words=80):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ba re an the on ing er ka mi ul pe fa ny we gu".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in random_words)


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from texts (assigned ids from 0) or (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return create_df(spark, "doc_id bigint, text string", rows).repartition(partitions)


def index_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_clusters(items, is_linked):
    """Return each item's degree and the lowest index in its connected component."""
    indices = range(len(items))
    neighbors = [
        {b for b in indices if a != b and is_linked(items[a], items[b])}
        for a in indices
    ]
    component_ids = {}
    for start in indices:
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return [(len(neighbors[n]), component_ids[n]) for n in indices]


def run_corpus_sql(corpus_dir, sql):
    """Run DuckDB SQL over the tables in `corpus_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "embeddings", "conversations"):
            connection.read_parquet(
                str(Path(corpus_dir) / f"{name}.parquet")
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()
