"""Helpers for building small test corpora. All text is synthetic, generated from syllables."""

import random
from collections.abc import Iterable, Sequence
from math import inf, nan
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetmix.definitions import build_sql_definition
from fleetmix.llm.batches import arrow_schema
from fleetmix.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES, Table

TABLES = (DOCUMENTS, LABELS, PAGES, EMBEDDINGS)
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ein ung keit ü ß ver be zu en".split(),
    "cc": "eau é oi que ment è ç ou on re".split(),
    "dd": "ко ст на ов ни ра пр ть ли же".split(),
}

# Column names that may collide with the operators' internal columns.
CONFLICTING_COLUMNS = "id kept row others phrases node root count rate draw score copy Payload a.b".split()


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(rng: random.Random, count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, count, lang))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    pa_schema = arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row, strict=True)) for row in rows], pa_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"my {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def write_corpus(output_dir: Path, rows_by_table: dict[Table, list[tuple]]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table, [])),
            table.path(output_dir),
        )
    return str(output_dir)


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table.path(data_dir)}'"
            )
        return pa.table(connection.sql(build_sql_definition(name)).arrow())


def make_edge_case_texts(rng: random.Random) -> list[str | None]:
    """Return null, blank, short, repetitive and long texts, with duplicates and shared passages."""
    base_text = prose(rng, 120)
    passage = prose(rng, 70)
    long_text = prose(rng, 6000)
    texts = [
        None,
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "One",
        "two words",
        "\xa0",
        "1 2 3",
        "🚗 \x00 É é",
    ]
    texts += [
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", " \n\t"),
        f"  {base_text}\r\n",
    ]
    texts += [
        apply_random_edits(rng, base_text, num_edits)
        for num_edits in (1, 1, 2, 3, 5, 6, 7, 8, 12, 30)
    ]
    texts += [
        f"{prose(rng, n)} {passage} {prose(rng, 40 - n)}" for n in (0, 1, 9, 25, 40)
    ]
    texts += [" ".join(passage.split()[:n]) for n in (49, 50, 51)]
    texts += [
        f"{passage} {passage}",
        "la " * 300,
        "la " * 50,
        "la " * 49,
        "la di " * 200,
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 40),
        "w" * 70_000,
        "w" * 70_000 + "v",
    ]
    texts += [
        prose(rng, rng.randint(1, 200), lang) for lang in SYLLABLES for _ in range(12)
    ]
    rng.shuffle(texts)
    return texts


def make_edge_case_corpus() -> dict[Table, list[tuple]]:
    rng = random.Random(1)
    texts = make_edge_case_texts(rng)
    doc_ids = rng.sample(range(-50, 300), len(texts) - 1) + [2**62]
    pages = [
        None,
        "",
        "",
        *(["é" * 500, "é" * 499 + "e", f"<p>{prose(rng, 900)}\r\n\r\n"] * 3),
    ]
    vectors = [[rng.gauss(0, 0.1) for _ in range(8)] for _ in range(90)] + [
        [0.25] * 8
    ] * 40
    vectors += [
        None,
        [nan] * 8,
        [inf, *[0] * 7],
        [None, *[1] * 7],
        [0] * 8,
        [-0.001] * 8,
        [3, 1],
    ] * 4
    rng.shuffle(vectors)
    return {
        DOCUMENTS: [
            (
                doc_id,
                text,
                rng.choice(["aa", "aa", None]),
                rng.choice(["a", "a", "b", None]),
                None,
            )
            for doc_id, text in zip(doc_ids, texts)
        ],
        LABELS: [
            (doc_id, None, rng.choice([0, 0, 1, None])) for doc_id in doc_ids[::2]
        ],
        PAGES: [
            (7 * i % 12, rng.choice([None, "http://a/b c\r\n"]), html)
            for i, html in enumerate(pages)
        ],
        EMBEDDINGS: [(4 * i - 100, vector) for i, vector in enumerate(vectors)],
    }
