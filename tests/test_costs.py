"""Check that jobs keep shuffle volume, rows per task and task memory within bounds."""

import pytest

from fleetmix import queries
from fleetmix.operators.joins import null_safe_join, lookup_join
from fleetmix.plans.ingest.exports import load_combined_stage, save_combined_stage
from fleetmix.plans.quality.cleaning import run_cleaning, write_cleaned_stages
from fleetmix.plans.revisions.merge import open_key_totals
from fleetmix.sources.tables import FUEL, REVISIONS, TYPES
from tests.support.compare import as_tuples, assert_same_rows, run_reference_query
from tests.support.costs import costs_of_work
from tests.support.tables import START_TIME, write_data_folder

NUM_ROWS = 20_000


@pytest.fixture(scope="module")
def few_revised_dir(tmp_path_factory):
    """Write a synthetic dataset with one fuel row per key and a revision for one key in 200."""
    fuels = ["GASOLINA", "DIESEL", "ALCOOL", "ALCOOL/GASOLINA", "GASOLINA/ELETRICO"]
    fuels += ["GAS NATURAL VEICULAR"]
    keys = [("SUL", str(n) if n else None, fuels[n % 6]) for n in range(NUM_ROWS)]
    vehicle_types = ["AUTOMOVEL", "UTILITARIO", "CAMINHONETE", "CAMIONETA", "ONIBUS"]
    tables = {
        FUEL: [(*key, 10, "2020") for key in keys],
        TYPES: [
            ("SUL", "1", vehicle_type, 40_000, "2020") for vehicle_type in vehicle_types
        ],
        REVISIONS: [
            (n, *key, 50, "2020", n % 7 == 0, START_TIME, START_TIME)
            for n, key in enumerate(keys[::200])
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("few_revised"), tables)


@pytest.fixture
def shuffles_per_line(spark, few_revised_dir, as_if_large):
    """Provide a function that verifies a query's result and returns shuffled rows per fuel row."""

    def measure_shuffle_ratio(query_name):
        with costs_of_work(spark) as costs:
            result = getattr(queries, query_name)(spark, few_revised_dir)
            assert as_tuples(result)
        assert_same_rows(result, run_reference_query(query_name, few_revised_dir))
        assert costs.shuffled_rows
        return costs.shuffled_rows / NUM_ROWS

    return measure_shuffle_ratio


def make_synthetic_fuel_df(spark, num_rows, municipality_expr="string(id)", tasks=1):
    return spark.range(num_rows, numPartitions=tasks).selectExpr(
        "'SUL' AS uf",
        f"{municipality_expr} AS municipio",
        "'DIESEL' AS combustivel",
        "1D AS quantidade",
        "string(2000 + id % 20) AS ano",
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("words", [1, 1000])
def test_sparse_lookup_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr("fleetmix.operators.key_filter.MOST_WORDS", words)
    key_exprs = (
        "IF(id % 3 = 0, NULL, string(id)) AS a",
        "IF(id % 2 = 0, NULL, string(id % 7)) AS b",
    )
    left_df = spark.range(6000).selectExpr(*key_exprs, "id")
    lookup_df = (
        spark.range(0, 9000, 20).selectExpr(*key_exprs, "id % 40 AS v").distinct()
    )
    joined_df = lookup_join(left_df, lookup_df, ["a", "b"], how, sparse=True)
    assert_same_rows(joined_df, null_safe_join(left_df, lookup_df, ["a", "b"], how))


def test_storing_a_large_municipality_avoids_task_skew(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetmix.sources.stored.ROWS_PER_PART", 1000)
    fuel_df = make_synthetic_fuel_df(
        spark, NUM_ROWS, "IF(id % 2 = 0, 'CAPITAL', string(id))", tasks=4
    )
    with costs_of_work(spark) as costs:
        table = open_key_totals(str(tmp_path), fuel_df)
    assert 0 < costs.task_rows < NUM_ROWS / 10
    assert len(table.read().inputFiles()) == len(table.parts())
    assert table.read().selectExpr("count(*)", "sum(quantidade)").first() == (
        NUM_ROWS / 2 + 10,
        NUM_ROWS,
    )


@pytest.mark.parametrize("files", [1, 64])
def test_storing_bounds_rows_per_scan_task_as_input_grows(
    spark, configure, tmp_path, monkeypatch, files
):
    monkeypatch.setattr("fleetmix.operators.partitioning.ROWS_PER_SCAN_TASK", 1000)
    configure("spark.sql.files.openCostInBytes", "4m")
    for num_rows in (NUM_ROWS, 4 * NUM_ROWS):
        path = str(tmp_path / f"fuel_{num_rows}")
        writer = make_synthetic_fuel_df(spark, num_rows, tasks=files).write
        writer.option("parquet.block.size", 4096).parquet(path)
        original_conf = spark.conf.getAll
        with costs_of_work(spark) as costs:
            table = open_key_totals(f"{path}_stored", FUEL.load(spark, path))
        assert 0 < costs.task_sent_rows < 2500
        assert table.read().selectExpr("count(*)", "sum(quantidade)").first() == (
            num_rows,
            num_rows,
        )
        assert spark.conf.getAll == original_conf


def test_merge_shuffles_input_once(shuffles_per_line):
    assert shuffles_per_line("merge_fuel_revisions") < 1.25


def test_alerts_shuffle_input_once(shuffles_per_line):
    assert shuffles_per_line("stream_revision_alerts") < 1.25


def test_revised_totals_shuffle_input_once(shuffles_per_line):
    assert shuffles_per_line("stream_revised_totals") < 1.25


def test_impact_does_not_shuffle_unrevised_rows(shuffles_per_line):
    assert shuffles_per_line("revision_impact") < 0.25


def test_staging_does_not_buffer_rows_with_default_writer_config(
    spark, configure, tmp_path
):
    configure("spark.sql.maxConcurrentOutputFileWriters", "0")
    fuel_df = make_synthetic_fuel_df(spark, NUM_ROWS)
    with costs_of_work(spark) as costs:
        save_combined_stage(fuel_df, fuel_df.toDF(*TYPES.columns), str(tmp_path))
    assert (costs.task_memory, costs.shuffled_rows) == (0, 0)
    assert (
        load_combined_stage(spark, str(tmp_path), [2007]).count() == 2 * NUM_ROWS / 20
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_history_does_not_shuffle_unrevised_rows(shuffles_per_line):
    assert shuffles_per_line("revision_history") < 0.25


def test_monthly_totals_do_not_shuffle_unrevised_rows(shuffles_per_line):
    assert shuffles_per_line("fuel_totals_as_of") < 0.25


@pytest.mark.usefixtures("as_if_large")
def test_releases_do_not_shuffle_unrevised_rows(spark, few_revised_dir):
    with costs_of_work(spark) as costs:
        released_rows = as_tuples(
            queries.publish_fleet_releases(spark, few_revised_dir)
        )
    assert 0 < costs.shuffled_rows / NUM_ROWS < 0.25
    changed_rows = as_tuples(run_reference_query("revision_impact", few_revised_dir))
    assert changed_rows
    assert {(*row[:4], row[5]) for row in changed_rows} <= {
        row[1:6] for row in released_rows
    }


def test_cleaning_bounds_rows_per_task_as_inputs_grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetmix.sources.stored.ROWS_PER_PART", 1000)
    fuel_df = make_synthetic_fuel_df(spark, 10 * NUM_ROWS, "string(id DIV 20)").where(
        "ano < '2002'"
    )
    paths = str(tmp_path / "fuel"), str(tmp_path / "types")
    fuel_df.write.parquet(paths[0])
    fuel_df.toDF(*TYPES.columns).write.parquet(paths[1])
    result = run_cleaning(spark, *paths, str(tmp_path / "out"))
    assert_same_rows(
        result.groupBy("status").sum("lines"),
        [("clean", NUM_ROWS), ("other_label", NUM_ROWS)],
    )
    clean_df = spark.read.parquet(str(tmp_path / "out" / "clean_tallies"))
    write_tasks_df = clean_df.selectExpr("left(_metadata.file_name, 10) AS task")
    read_tasks_df = result.selectExpr("spark_partition_id() AS task", "status").where(
        "status != 'clean'"
    )
    for tasks_df in (write_tasks_df, read_tasks_df):
        assert tasks_df.toPandas().task.value_counts().max() < 3500


@pytest.mark.parametrize("broadcast_threshold", ["1k", "10m"])
def test_cleaning_bounds_rows_per_task_with_or_without_broadcast_join(
    spark, configure, tmp_path, monkeypatch, broadcast_threshold
):
    monkeypatch.setattr("fleetmix.operators.partitioning.ROWS_PER_SCAN_TASK", 2500)
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Each synthetic municipality has one row with its name in lowercase.
    municipality_expr = "concat(IF(id % 100 = 0, 'vila ', 'VILA '), id DIV 100)"
    source_df = make_synthetic_fuel_df(
        spark, 4 * NUM_ROWS, municipality_expr, tasks=40
    ).replace("2001", "20x1")
    source_df.write.parquet(str(tmp_path / "fuel"))
    fuel_df = FUEL.load(spark, tmp_path / "fuel")
    split_conf_keys = [
        "spark.sql.files.minPartitionNum",
        "spark.sql.files.openCostInBytes",
    ]
    original_conf = [spark.conf.get(key) for key in split_conf_keys]
    with costs_of_work(spark) as costs:
        write_cleaned_stages(
            fuel_df, fuel_df.toDF(*TYPES.columns).limit(0), str(tmp_path)
        )
    assert 0 < costs.task_sent_rows < 5000
    assert costs.shuffled_rows < 1.25 * 4 * NUM_ROWS
    assert [spark.conf.get(key) for key in split_conf_keys] == original_conf
    clean_df = spark.read.parquet(str(tmp_path / "clean_tallies"))
    assert clean_df.selectExpr("count(DISTINCT municipio)", "sum(lines)").first() == (
        800,
        76_000,
    )
