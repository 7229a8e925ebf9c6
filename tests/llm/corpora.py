"""Small synthetic test corpora, and helpers for checking results."""

import contextlib
import hashlib
import io
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Syllables of two synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ren"),
    "bb": ("sch", "öß", "ve", "zy", "qu"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "TWO\tWords",
    "12345 !?",
    "it's we'll  they're\n\n 'tis ''s",
    "École ÉCOLE İstanbul STRAßE",
    "école école i̇stanbul straße",
    "日本語の文章 🙂🙃 é  　 b  \x85 c\x1c d",
    "nul\x00inside <|endoftext|> and\\back `ticks`",
]
# Names that the operators use internally for columns and lambda variables.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "digest",
        "mark",
        "lines",
        "kept",
        "point",
        "tie",
        "bytes",
        "verdict",
        "tokens",
        "hashes",
        "start",
    ),
    *(
        "node",
        "group",
        "payload",
        "rate",
        "draw",
        "size",
        "weight",
        "rank_no",
        "_salt",
        "group_size",
        "a.b",
    ),
)


def generate_prose(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def edge_case_documents():
    """Return duplicated edge-case texts, two very long texts, and prose with shared lines; some labels and sources are null."""
    texts = [(text, None) for text in EDGE_CASE_TEXTS * 2]
    texts += [
        (generate_prose(1, 40_000), "aa"),
        (generate_prose(1, 39_000) + "\n" + "z" * 3000, "aa"),
    ]
    texts += [
        (f"{generate_prose(i % 3, 4, lang)}\n{generate_prose(i, 60, lang)}", lang)
        for i in range(30)
        for lang in SYLLABLES
    ]
    doc_ids = random.Random(1).sample([*range(-40, 400), 2**40, 2**62], len(texts))
    return [
        (
            doc_id,
            text,
            lang,
            ("web", "web", "books", None)[i % 4],
            None if i % 9 == 0 else len(text or ""),
        )
        for i, (doc_id, (text, lang)) in enumerate(zip(doc_ids, texts))
    ]


def write_documents(data_dir, rows):
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def texts_by_id(data_dir):
    """Map each document id to its text, in id order, replacing null text with an empty string."""
    documents = (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in documents}


def create_df(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(list(rows), schema)


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_columns_preserved(rows):
    """Assert that `rows` is non-empty and the columns added by `with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def run_reference_sql(query, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(query).fetchall()


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_native(df):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(df))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
