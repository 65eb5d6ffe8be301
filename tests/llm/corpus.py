"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from forgepulse.session import configured
from tests.support import make_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "123 !!! ...",
    "one",
    "One",
    "one ",
    "Two Words",
    "ÉCOLE école İstanbul ß ǅ K é",
    "no break em\u0085next\x1cfile\x00nul",
    "日本語のテキスト、句読点。 😀👩‍👩‍👧 \U0010ffff",
    "it's they'RE <|endoftext|>   \n\n  x\r\n",
    "la " * 200,
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "content",
    "passages",
    "earlier",
    "hash",
    "tie",
    "position",
    "others",
    "before",
    "a.b`c",
)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    items = [generate_text(rng, size) for size in (1, 3, 9, 10, 11, 40, 40)] + [
        None,
        "",
        "?!",
        "TWO, words",
    ]
    base = generate_text(rng, 400)
    passage = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base.upper(),
        base.replace(" ", "\n "),
        generate_text(rng, 60_000),
    ]
    texts += [
        apply_random_edits(rng, base, num_edits) for num_edits in (1, 1, 2, 3, 5, 9, 30)
    ]
    texts += [
        f"{generate_text(rng, 50)} {' '.join(passage.split()[:size])} {generate_text(rng, 9)}"
        for size in (34, 35, 36, 60)
    ]
    texts += [
        f"{generate_text(rng, 30)} ({item.upper().replace(' ', ' - ')}). {generate_text(rng, 30)}"
        for item in items[:7]
    ]
    texts += [" ".join(items[5].split()[5 : 5 + size]) for size in (9, 10)] + [
        " ".join(items[2].split()[1:])
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 1000), len(texts) - 2)]
    return {
        "documents": [
            (
                doc_id,
                text,
                rng.choice(["aa", "bb", None]),
                rng.choice(["s", None]),
                len(text or "") or None,
            )
            for doc_id, text in zip(ids, texts)
        ],
        "labels": [(doc_id, None, rng.choice([0, 1, None])) for doc_id in [*ids, 5000]],
        "benchmark": [*zip(range(5, 100), items), (100, items[5]), (100, items[6])],
        "pages": [
            (page_id, rng.choice([None, "", "http://a.example/é x\r\n"]), text)
            for page_id, text in zip(ids, texts)
        ],
    }


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    for table_name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{table_name}.parquet"
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{corpus_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def read_texts(corpus_dir: str) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    }


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal and output column names, plus an unsortable, unhashable map column."""
    extra_columns = [
        lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)
    ]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("tags"))


def assert_columns_preserved(result_df: DataFrame) -> None:
    assert len(set(map(str.lower, result_df.columns))) == len(result_df.columns)
    row = result_df.first().asDict()
    assert [row[name] for name in (*CONFLICTING_COLUMNS, "tags")] == ["mine"] * len(
        CONFLICTING_COLUMNS
    ) + [{1: 2}]


def force_distributed_execution(spark: SparkSession, batch_rows: int = 7):
    """Exercise large-scale code paths on small inputs by using small batches, many tasks and no broadcast joins."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return configured(spark, settings)


def assert_matches_sql(result_df: DataFrame, corpus_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql).to_arrow_table().sort_by("doc_id")
    actual = result_df.toArrow().sort_by("doc_id")
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.to_pylist() == expected.to_pylist()
