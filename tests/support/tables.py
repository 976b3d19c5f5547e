"""Helpers for writing small test datasets. All places and counts in the tests are synthetic."""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetmix.sources.tables import (
    EDITIONS,
    FUEL,
    FUEL_WORKBOOKS,
    REVISIONS,
    TYPE_WORKBOOKS,
    TYPES,
    Table,
)
from fleetmix.vocabulary import FUEL_CLASS_BY_LABEL, SUPPORTED_TYPES, PLACEHOLDER_STATES
from tests.support.workbooks import FUEL_HEADER, TYPE_HEADER, make_workbook

START_TIME = datetime(2025, 1, 31, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_rows(path: Path | str, table: Table, rows: Iterable[tuple]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.schema, rows), path)


def read_rows(table: Table, data_dir: str) -> list[tuple]:
    rows = pq.read_table(table.path(data_dir), columns=table.columns).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_data_folder(
    data_dir: Path, rows_by_table: dict[Table, Iterable[tuple]]
) -> str:
    """Write the given rows to `data_dir` and return its path. Omitted tables are written empty."""
    for table in (FUEL, TYPES, EDITIONS, REVISIONS, FUEL_WORKBOOKS, TYPE_WORKBOOKS):
        write_rows(table.path(data_dir), table, rows_by_table.get(table, []))
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[Table, list[tuple]]:
    """Generate small tables covering edge cases in keys, labels, counts and files."""
    rng = random.Random(seed)
    fuel_rows = _make_count_rows(
        rng,
        [
            *FUEL_CLASS_BY_LABEL,
            "SEM MOTOR",
            "Diesel",
            "DIESEL\xa0",
            "gasolına",
            "",
            None,
        ],
    )
    type_rows = _make_count_rows(
        rng, [*SUPPORTED_TYPES, "REBOQUE", "Onibus", "AUTOMOVEL ", "", None]
    )
    edition_rows = [
        (*row[:3], rng.choice([row[3], 7.0]), ano, START_TIME + timedelta(days=day))
        for uf, ano, day in [
            ("SUL", "2019", 2),
            ("SUL", "2019", 1),
            ("NORTE", "2024", 1),
            ("SUL", "", 1),
        ]
        for row in type_rows
        if (row[0], row[4]) == (uf, "2019")
    ]
    return {
        FUEL: fuel_rows,
        TYPES: type_rows,
        EDITIONS: edition_rows,
        REVISIONS: _make_revisions(rng, fuel_rows),
        FUEL_WORKBOOKS: _make_workbooks(rng, FUEL_HEADER, fuel_rows),
        TYPE_WORKBOOKS: _make_workbooks(rng, TYPE_HEADER, type_rows),
    }


def _make_count_rows(rng: random.Random, labels: list[str | None]) -> list[tuple]:
    # The misspellings and mojibake in these names are synthetic.
    names = [
        "SÃO BENTO",
        "São  Bento",
        "SÃ\x83O BENTO",
        "SÃO BENTO",
        "SAO BENTA",
        "SAO BETA",
    ]
    names += [
        "VILA ALTA",
        'VILA ALTA (obs.: "a", b\\c\r\nd)',
        "NA",
        "#1",
        "",
        "🚗",
        "￿",
        None,
    ]
    states = [
        "SUL",
        "SUL",
        "SUL",
        "NORTE",
        "NORTE",
        "D’OESTE",
        "",
        None,
        *PLACEHOLDER_STATES[2:4],
    ]
    years = ["2016", "2018", "2019", "2020", "2021", "2022", "2020\n", "20x1", "", None]
    rows = []
    for municipio in names:
        for uf in dict.fromkeys(["SUL", *rng.sample(states, 3)]):
            for ano in rng.sample(years, 8):
                edge_case_counts = [0.0, -3.0, 2.5, 0.25, 4000.0]
                if ano in ("2021", None) and uf == "NORTE":
                    edge_case_counts += [None, nan, inf, -inf]
                for label in rng.sample(
                    labels, rng.choice([1, *[len(labels) - 2] * 4])
                ):
                    count = (
                        rng.choice(edge_case_counts)
                        if rng.random() < 0.08
                        else float(rng.randint(1, 60))
                    )
                    rows += [(uf, municipio, label, count, ano)] * rng.choice(
                        [1] * 9 + [2]
                    )
    rows += [
        ("ILHA", "VAZIA", label, 0.0, ano)
        for label in labels
        for ano in ("2019", "0007")
    ]
    rows += [
        ("ILHA", "ANTIGA", labels[0], 5.0, ano) for ano in ("0009", "0012", "2018")
    ]
    rng.shuffle(rows)
    return rows


def _make_revisions(rng: random.Random, fuel_rows: list[tuple]) -> list[tuple]:
    invalid_count_rows = [
        row for row in fuel_rows if row[3] is None or not abs(row[3]) < inf
    ]
    target_rows = (
        rng.sample(fuel_rows, 80)
        + invalid_count_rows
        + [("LESTE", "NOVA", "DIESEL", 1.0, "2019")]
    )
    revisions = []
    for revision_id in rng.sample(range(10_000), 400):
        uf, municipio, label, _, ano = rng.choice(target_rows)
        count = rng.choice([float(rng.randint(0, 90))] * 12 + [None, nan, -1.0, 0.5])
        revised_at = START_TIME + timedelta(
            minutes=15 * rng.randint(0, 40), days=rng.choice([0, 0, 28, 90])
        )
        received_at = revised_at + timedelta(hours=rng.choice([0, 1, 24, 25, 900]))
        revision = (
            revision_id,
            uf,
            municipio,
            label,
            count,
            ano,
            rng.random() < 0.15,
            revised_at,
            received_at,
        )
        revisions += [revision] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(revisions)
    return revisions


def _make_workbooks(
    rng: random.Random, header: tuple[str, ...], rows: list[tuple]
) -> list[tuple]:
    def sample_rows(count: int) -> list[tuple]:
        return [row[:4] for row in rng.sample(rows, count) if "\r" not in str(row[1])]

    base_rows = [
        row for row in rows if row[4] == "2019" and row[1] in ("SÃO BENTO", "NA", None)
    ]
    rows = [row for row in rows if row[1] != "￿"]
    base_workbook = make_workbook(
        [header, *(row[:4] for row in base_rows), ("TOTAL", None, None, 5), (" ", "\t")]
    )
    text_count_rows = [
        (" SUL\t", "X", base_rows[0][2], text)
        for text in (" 12 ", "1e3", "1.234", "1,5", "12f")
    ]
    files = {
        "frota 2019.xlsx": base_workbook,
        "a copy+%20[2020].XLSX": base_workbook,
        "_lote_202112.xlsx": make_workbook(
            [header, *sample_rows(40), *text_count_rows], shared=False
        ),
        "sem ano.xlsx": make_workbook(
            [header, *sample_rows(30), (None, None, None, None, "note")]
        ),
        "reversed 2022.dat": make_workbook(
            [row[::-1] for row in [header, *sample_rows(30)]]
        ),
        "titled 2022.xlsx": make_workbook([("Frota",), header, *sample_rows(5)]),
        "twice 2022.xlsx": make_workbook(
            [(*header, "QTD VEICULOS", "uf"), *sample_rows(5)]
        ),
        "only header 2023.xlsx": make_workbook([header]),
        "cut 2023.xlsx": base_workbook[: len(base_workbook) // 2],
        "empty 2023.xlsx": b"",
        ".~lock.frota 2019.xlsx#": b"locked",
    }
    edge_case_names = [
        "2020 10:30.xlsx",
        "2020.xlsx._COPYING_",
        "_ano=2020.xlsx",
        ".2020.crc",
        "{2020}*",
    ]
    files |= dict.fromkeys(edge_case_names, make_workbook([header, *sample_rows(20)]))
    arrival_times = [datetime(year, 2, 1, tzinfo=UTC) for year in (2021, 2022, 2023)]
    return [
        (name, arrival_times[i % 3], content)
        for i, (name, content) in enumerate(files.items())
    ]
