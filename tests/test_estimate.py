"""Test the fleet estimate on small datasets with hand-computed expected results."""

import pytest

from fleetmix import queries
from fleetmix.plans.estimate import model
from fleetmix.plans.estimate.editions import run_refresh, get_estimate_table
from fleetmix.plans.estimate.jobs import run_estimate
from fleetmix.plans.estimate.steps import compute_fuel_totals, compute_yearly_factors
from fleetmix.sources.paths import SharedPath
from fleetmix.sources.tables import EDITIONS, FUEL, TYPES
from fleetmix.vocabulary import (
    FUEL_CLASS_BY_LABEL,
    LIGHT_TYPES,
    PLACEHOLDER_STATES,
    slug,
)
from tests.support.compare import as_tuples, assert_same_rows, run_reference_query
from tests.support.faults import SimulatedCrash, stopping_at
from tests.support.tables import frame, write_data_folder, write_rows

STATE_YEARS = [("2020", "SP"), ("2020", "RJ"), ("2021", "SP")]
FUEL_COUNTS = {
    "ALCOOL": (60, 10, 60),
    "GAS NATURAL VEICULAR": (20, 30, None),
    "ALCOOL/GASOLINA": (500, 200, 500),
    "DIESEL": (140, 17, 280),
    "ELETRICO/FONTE EXTERNA": (25, None, 25),
    "GASOLINA": (585, 163, 465),
}
TYPE_COUNTS = {
    "AUTOMOVEL": (640, 80, 800),
    "CAMINHAO": (34, 8, 42),
    "CAMINHAO TRATOR": (10, 4, 12),
    "CAMINHONETE": (96, 12, 120),
    "CAMIONETA": (32, 4, 40),
    "MICROONIBUS": (6, 4, 8),
    "MOTOCICLETA": (160, 160, 200),
    "MOTONETA": (40, 40, 50),
    "ONIBUS": (14, 4, 18),
    "UTILITARIO": (32, 20, 40),
}
EXPECTED_CELLS = {
    "automovel_alcool": (60, 10, 60),
    "automovel_eletrico": (20, 0, 20),
    "automovel_flex": (476, 60, None),
    "automovel_gasolina": (224, 0, None),
    "automovel_gnv": (20, 30, None),
    "caminhao_diesel": (42, 10, 42),
    "caminhaotrator_diesel": (12, 5, 12),
    "caminhonete_diesel": (45, -6, 150),
    "caminhonete_eletrico": (3, 0, 3),
    "caminhonete_gasolina": (72, 21, -33),
    "camioneta_diesel": (15, -2, 50),
    "camioneta_eletrico": (1, 0, 1),
    "camioneta_gasolina": (24, 7, -11),
    "microonibus_diesel": (8, 5, 8),
    "motocicleta_gasolina": (200, 200, 200),
    "motoneta_gasolina": (50, 50, 50),
    "onibus_diesel": (18, 5, 18),
    "utilitario_eletrico": (1, 0, 1),
    "utilitario_flex": (24, 25, 24),
    "utilitario_gasolina": (15, 0, 15),
}
FLEX_CELLS = [
    "automovel_flex",
    "automovel_gasolina",
    "utilitario_flex",
    "utilitario_gasolina",
]
DIESEL_CELLS = [
    f"{t}_{fuel}"
    for t in ("caminhonete", "camioneta")
    for fuel in ("diesel", "gasolina")
]


def lines(counts):
    return [
        (uf, "CENTRO", label, count, ano)
        for label, state_year_counts in counts.items()
        for (ano, uf), count in zip(STATE_YEARS, state_year_counts)
        if count is not None
    ]


def get_expected_cells(state_year):
    return {
        cell: values[STATE_YEARS.index(state_year)]
        for cell, values in EXPECTED_CELLS.items()
    }


def group_by_state_year(estimate_df):
    cells_by_state_year = {}
    for ano, uf, tipo, fuel, count in as_tuples(estimate_df):
        cells_by_state_year.setdefault((ano, uf), {})[f"{tipo}_{fuel}"] = count
    return cells_by_state_year


def make_count_dfs(spark, fuel_rows, type_rows):
    return frame(spark, FUEL.schema, fuel_rows), frame(spark, TYPES.schema, type_rows)


def test_estimate_ignores_placeholder_states_and_unsupported_labels(spark):
    fuel_rows = lines(FUEL_COUNTS) + [
        (uf, "X", "DIESEL", 9, "2020") for uf in (*PLACEHOLDER_STATES, None)
    ]
    type_rows = lines(TYPE_COUNTS) + [
        (uf, "X", "AUTOMOVEL", 9, "2020") for uf in PLACEHOLDER_STATES
    ]
    fuel_rows.append(("SP", "X", "SEM INFORMACAO", 9, "2020"))
    type_rows.append(("SP", "X", "REBOQUE", 9, "2020"))
    estimate_df = model.estimate_fleet(*make_count_dfs(spark, fuel_rows, type_rows))
    assert group_by_state_year(estimate_df) == {
        key: get_expected_cells(key) for key in STATE_YEARS
    }


def test_correction_factor_is_national_and_per_year(spark):
    state_totals_df = model.build_state_totals(
        *make_count_dfs(spark, lines(FUEL_COUNTS), lines(TYPE_COUNTS))
    )
    assert_same_rows(
        compute_yearly_factors(state_totals_df),
        [("2020", 1750, 1400, 1.25), ("2021", 1330, 1330, 1)],
    )


def test_every_known_label_maps_to_a_fuel_class(spark):
    fuel_df = frame(
        spark,
        FUEL.schema,
        [("SP", "X", label, 1, "2020") for label in FUEL_CLASS_BY_LABEL],
    )
    totals = {row[2]: row[3] for row in as_tuples(compute_fuel_totals(fuel_df))}
    assert totals == {
        "Álcool": 2,
        "GNV": 5,
        "Flex": 1,
        "Diesel": 2,
        "Elétrico": 4,
        "Gasolina": 2,
    }


@pytest.mark.parametrize(
    ("change", "differences"),
    [
        ({"ALCOOL/GASOLINA": 780}, dict(zip(FLEX_CELLS, (700, 0, 37, 2)))),
        (
            {"ALCOOL": 800},
            {"automovel_alcool": 800, "automovel_flex": -40, "automovel_gasolina": 0},
        ),
        ({"DIESEL": 82}, dict(zip(DIESEL_CELLS, (2, 115, 0, 39)))),
        (
            {"ELETRICO/FONTE EXTERNA": 10},
            {f"{t}_eletrico": n for t, n in zip(model.LIGHT_TYPE_COLUMNS, (8, 0, 1, 0))}
            | {
                f"{t}_gasolina": n
                for t, n in zip(model.LIGHT_TYPE_COLUMNS, (236, 16, 74, 25))
            },
        ),
        ({"ALCOOL/GASOLINA": None}, dict.fromkeys(FLEX_CELLS)),
        ({"DIESEL": None}, dict.fromkeys(DIESEL_CELLS)),
        ({"ONIBUS": None}, dict.fromkeys([*DIESEL_CELLS, "onibus_diesel"])),
        (
            {"UTILITARIO": None},
            dict(zip(FLEX_CELLS, (500, 199, None, None)))
            | {"automovel_eletrico": 21, "utilitario_eletrico": None},
        ),
        (
            {"CAMIONETA": None},
            dict(zip(DIESEL_CELLS, (60, 57, None, None)))
            | {
                "automovel_eletrico": 21,
                "automovel_gasolina": 223,
                "camioneta_eletrico": None,
            },
        ),
        (
            dict.fromkeys(LIGHT_TYPES, 0),
            dict.fromkeys(FLEX_CELLS + DIESEL_CELLS)
            | {f"{t}_eletrico": 0 for t in model.LIGHT_TYPE_COLUMNS},
        ),
        ({"AUTOMOVEL": None}, None),
    ],
    ids=lambda value: "-".join(value or ["no rows"])[:24],
)
def test_allocation_of_scaled_counts(spark, change, differences):
    fuel_counts = {
        label: [change.get(label, counts[0])] for label, counts in FUEL_COUNTS.items()
    }
    scaled_counts = {
        label: [change.get(label, counts[2])] for label, counts in TYPE_COUNTS.items()
    }
    estimate_df = model.allocate_and_unpivot(
        model.build_state_totals(
            *make_count_dfs(spark, lines(fuel_counts), lines(scaled_counts))
        )
    )
    expected = (
        {}
        if differences is None
        else {STATE_YEARS[0]: get_expected_cells(STATE_YEARS[0]) | differences}
    )
    assert group_by_state_year(estimate_df) == expected


def test_null_type_count_propagates_across_its_year_only(spark):
    type_rows = [*lines(TYPE_COUNTS), ("RJ", "X", "MOTONETA", None, "2020")]
    estimate = group_by_state_year(
        model.estimate_fleet(*make_count_dfs(spark, lines(FUEL_COUNTS), type_rows))
    )
    non_null_cells = {
        cell for cell, count in estimate["2020", "SP"].items() if count is not None
    }
    assert non_null_cells == {"automovel_alcool", "automovel_gnv"}
    assert estimate["2021", "SP"] == get_expected_cells(("2021", "SP"))


def test_null_state_is_included_in_correction_factor_and_output(spark):
    null_state_rows = [
        (None, "X", label, counts[2], "2021") for label, counts in TYPE_COUNTS.items()
    ]
    count_dfs = make_count_dfs(
        spark, lines(FUEL_COUNTS), lines(TYPE_COUNTS) + null_state_rows
    )
    cells = group_by_state_year(model.estimate_fleet(*count_dfs))["2021", None]
    assert (cells["caminhao_diesel"], cells["automovel_eletrico"]) == (21, 0)
    assert [cells[name] for name in FLEX_CELLS + DIESEL_CELLS] == [None] * 8


def test_cells_sum_to_scaled_count_per_type(spark, data_dir):
    cells = queries.assemble_fleet(spark, data_dir).toPandas()
    sums = (
        cells.groupby(["ano", "uf", "tipo"])
        .qtde.agg(lambda group: group.sum(skipna=False))
        .dropna()
    )
    scaled = queries.apply_correction(spark, data_dir).toPandas()
    scaled = (
        scaled.assign(tipo=scaled.tipo.map(slug)).set_index(["ano", "uf", "tipo"]).qtde
    )
    # The rounded flex allocation can overshoot by at most 0.5, and only for a fractional fuel total.
    assert len(sums) > 100 and (sums - scaled[sums.index]).between(0, 0.5).all()


def test_estimate_is_invariant_to_split_rows_and_other_years(spark):
    def make_split_rows(counts):
        halved_rows = [(*row[:3], row[3] / 2, row[4]) for row in lines(counts)]
        return [
            *halved_rows,
            *reversed(halved_rows),
            ("SP", "X", next(iter(counts)), None, "1999"),
        ]

    fuel_df, types_df = make_count_dfs(
        spark, make_split_rows(FUEL_COUNTS), make_split_rows(TYPE_COUNTS)
    )
    estimate_df = model.estimate_fleet(fuel_df.repartition(5), types_df.repartition(3))
    assert group_by_state_year(estimate_df.where("ano > '1999'")) == {
        key: get_expected_cells(key) for key in STATE_YEARS
    }


def test_published_file_is_sorted_and_overwritten_on_rerun(spark, tmp_path):
    def publish(type_rows):
        data_dir = write_data_folder(
            tmp_path / "data", {FUEL: lines(FUEL_COUNTS), TYPES: type_rows}
        )
        run_estimate(
            spark, FUEL.path(data_dir), TYPES.path(data_dir), str(tmp_path / "out")
        )
        return (tmp_path / "out" / "fleet_estimate.csv").read_text().splitlines()

    records = publish([*lines(TYPE_COUNTS), (None, "X", "AUTOMOVEL", 1, None)])
    assert records[:2] == [
        "ano,uf,tipo,combustivel,qtde",
        "2020,RJ,automovel,alcool,10",
    ]
    assert records[1:61] == sorted(records[1:61])
    assert records[-1] == "NA,NA,utilitario,gasolina,NA"
    assert len(publish(lines(TYPE_COUNTS))) == 61


def test_refresh_recovers_from_crash_without_rewriting_other_years(
    spark, awkward_dir, tmp_path
):
    def refresh(editions_path):
        paths = FUEL.path(awkward_dir), TYPES.path(awkward_dir), editions_path
        return run_refresh(spark, *paths, str(tmp_path))

    table = get_estimate_table(spark, str(tmp_path))
    write_rows(tmp_path / "none.parquet", EDITIONS, [])
    initial_rows = as_tuples(refresh(tmp_path / "none.parquet"))
    untouched_files = table.read([2020]).inputFiles()

    with stopping_at(SharedPath, "create_atomically"), pytest.raises(SimulatedCrash):
        refresh(EDITIONS.path(awkward_dir))
    assert_same_rows(table.read(), initial_rows)

    expected = run_reference_query("refresh_fleet_years", awkward_dir)
    assert_same_rows(refresh(EDITIONS.path(awkward_dir)), expected)
    assert_same_rows(refresh(EDITIONS.path(awkward_dir)), expected)
    assert table.read([2020]).inputFiles() == untouched_files != []
