"""Build a clean municipal table from both raw sources and quarantine the rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.calendar import is_year
from fleetmix.functions.counts import is_missing, sum_or_zero
from fleetmix.functions.sql import with_columns, aliased_exprs, is_not_in, is_in, recode
from fleetmix.operators.joins import fits_broadcast, has_hot_key, lookup_join
from fleetmix.operators.lineage import Measured, materialize, materialize_with_metrics
from fleetmix.operators.partitioning import scanning_by_rows
from fleetmix.operators.totals import aggregate_by_partition
from fleetmix.plans.lines import union_sources
from fleetmix.plans.names.respelling import repair_label_expr, repair_state_names
from fleetmix.plans.names.spellings import add_canonical_names
from fleetmix.sources.paths import (
    resolve_output_folder,
    create_scratch_folder,
    scratch_scope,
)
from fleetmix.sources.stages import load_stage, save_stage
from fleetmix.sources.tables import FUEL, TYPES
from fleetmix.vocabulary import (
    FUEL_CLASSES,
    SUPPORTED_TYPES,
    MUNICIPALITY_KEY,
    MUNICIPALITY_YEAR_KEY,
    PLACEHOLDER_STATES,
)

CLEAN = "clean_tallies"
QUARANTINE = "quarantine"
RESPELLINGS = "respellings"

_GROUP_KEY = ("tally", "status", *MUNICIPALITY_YEAR_KEY, "label")
_GROUP_KEY_SCHEMA = ", ".join(f"{column} string" for column in _GROUP_KEY)
CLEAN_SCHEMA = f"{_GROUP_KEY_SCHEMA}, lines bigint, vehicles double"
QUARANTINE_SCHEMA = f"{_GROUP_KEY_SCHEMA}, vehicles double"

_STATUS_EXPR = f"""CASE WHEN NOT {is_year("ano")} THEN 'bad_year'
    WHEN clean_uf IS NULL OR NOT {is_not_in("clean_uf", PLACEHOLDER_STATES)} THEN 'no_state'
    WHEN municipio IS NULL THEN 'no_municipality'
    WHEN clean_label IS NULL THEN 'other_label'
    WHEN {is_missing("vehicles")} THEN 'blank_count'
    WHEN vehicles < 0 THEN 'negative_count' ELSE 'clean' END"""


def write_cleaned_stages(fuel: DataFrame, types: DataFrame, output_dir: str) -> None:
    """Overwrite the `clean_tallies` and `quarantine` stages and the `respellings` table.

    State, municipality and label spellings are corrected first. Valid rows are then aggregated by
    municipality, year, and fuel class or supported type. All other rows are quarantined with their
    original values, and with the first failed check as their `status`.
    """
    records = union_sources(fuel, types, MUNICIPALITY_YEAR_KEY)
    row_counts = fuel.count(), types.count()
    with scratch_scope():
        state_lookup, municipality_lookup, label_lookup = _build_replacement_lookups(
            records
        )
        with scanning_by_rows(fuel.sparkSession, max(row_counts)):
            corrected = _apply_replacements(
                _flag_hot_keys(records), state_lookup, municipality_lookup, label_lookup
            )
            name_exprs = {
                "uf": "clean_uf",
                "municipio": "coalesce(canonical, municipio)",
            }
            valid_rows = with_columns(
                corrected.filter("status = 'clean'"), **name_exprs, label="clean_label"
            )
            save_stage(
                _aggregate_records(valid_rows, sum(row_counts)), output_dir, CLEAN
            )
            rejected_rows = corrected.filter("status != 'clean'").select(
                *_GROUP_KEY, "vehicles"
            )
            save_stage(rejected_rows, output_dir, QUARANTINE)
        replacements_path = resolve_output_folder(
            fuel.sparkSession, output_dir, RESPELLINGS
        )
        _union_replacements(
            state_lookup.frame, municipality_lookup.frame, label_lookup.frame
        ).write.parquet(replacements_path, "overwrite")


def run_cleaning(
    spark: SparkSession, fuel_path: str, type_path: str, output_dir: str
) -> DataFrame:
    """Clean both sources and write municipal totals, quarantined rows and spelling corrections."""
    write_cleaned_stages(
        FUEL.load(spark, fuel_path), TYPES.load(spark, type_path), output_dir
    )
    rejected_rows = load_stage(spark, output_dir, QUARANTINE, QUARANTINE_SCHEMA)
    rejected_totals = _aggregate_records(
        _flag_hot_keys(rejected_rows), rejected_rows.count()
    )
    return load_stage(spark, output_dir, CLEAN, CLEAN_SCHEMA).unionByName(
        rejected_totals
    )


def clean_municipal_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both sources by canonical municipality name, and summarise the rejected rows."""
    paths = FUEL.path(data_dir), TYPES.path(data_dir)
    return run_cleaning(spark, *paths, create_scratch_folder(spark, "cleaning"))


def _build_replacement_lookups(
    records: DataFrame,
) -> tuple[Measured, Measured, Measured]:
    """Build lookup tables of the states, municipalities and labels that need correcting.

    Corrections are expensive, so each is computed once per distinct value.
    """
    grouped = records.groupingSets(
        [list(MUNICIPALITY_KEY), ["tally", "label"]],
        *MUNICIPALITY_KEY,
        "tally",
        "label",
    )
    value_counts = materialize(grouped.agg(*aliased_exprs(lines="count(*)")))
    state_lookup = materialize_with_metrics(
        repair_state_names(value_counts).filter("uf != repaired_uf")
    )

    name_counts = with_columns(
        lookup_join(value_counts.dropna(subset=MUNICIPALITY_KEY), state_lookup, ["uf"]),
        uf="nvl(repaired_uf, uf)",
    )
    canonical_names = add_canonical_names(
        name_counts.groupBy(*MUNICIPALITY_KEY).agg(*aliased_exprs(lines="sum(lines)"))
    )
    changed_names = canonical_names.filter("municipio != canonical")
    municipality_lookup = materialize_with_metrics(
        changed_names.selectExpr("uf AS clean_uf", "municipio", "canonical")
    )

    labels = value_counts.select("tally", "label").dropna()
    repaired_labels = with_columns(
        labels, repaired_label=repair_label_expr("tally", "label")
    )
    return (
        state_lookup,
        municipality_lookup,
        materialize_with_metrics(repaired_labels.filter("label != repaired_label")),
    )


def _apply_replacements(
    records: DataFrame,
    state_lookup: Measured,
    municipality_lookup: Measured,
    label_lookup: Measured,
) -> DataFrame:
    """Add `clean_uf`, `canonical` (null if the name is unchanged), `clean_label` and `status`.

    `municipality_lookup` grows with the data, but few rows match it. A sparse join keeps the other
    rows in their input partitions. A regular join would shuffle them into fewer tasks, which spill
    before the rows are aggregated.
    """
    corrected = with_columns(
        lookup_join(records, state_lookup, ["uf"]), clean_uf="coalesce(repaired_uf, uf)"
    )
    use_sparse_join = not fits_broadcast(municipality_lookup)
    corrected = lookup_join(
        corrected,
        municipality_lookup,
        ["clean_uf", "municipio"],
        sparse=use_sparse_join,
    )
    return with_columns(
        lookup_join(corrected, label_lookup, ["tally", "label"]),
        raw="coalesce(repaired_label, label)",
        clean_label=f"""IF(tally = 'fuel',
            {recode("raw", FUEL_CLASSES)}, IF({is_in("raw", SUPPORTED_TYPES)}, raw, NULL))""",
        status=_STATUS_EXPR,
    )


def _union_replacements(
    state_lookup: DataFrame, municipality_lookup: DataFrame, label_lookup: DataFrame
) -> DataFrame:
    """Union the lookups into one table, where `within` is a name's state or a label's source."""
    return (
        state_lookup.selectExpr("'uf'", "string(NULL)", "uf", "repaired_uf")
        .union(
            municipality_lookup.selectExpr(
                "'municipio'", "clean_uf", "municipio", "canonical"
            )
        )
        .union(label_lookup.selectExpr("'label'", "tally", "label", "repaired_label"))
        .toDF("field", "within", "written", "replacement")
    )


def _flag_hot_keys(records: DataFrame) -> DataFrame:
    """Add a `hot` flag for skewed municipalities, which have too many rows for one task."""
    return with_columns(records, hot=has_hot_key(records, MUNICIPALITY_KEY))


def _aggregate_records(records: DataFrame, row_count: int) -> DataFrame:
    aggregations = {
        "lines": "coalesce(sum(lines), 0L)",
        "vehicles": sum_or_zero("vehicles"),
    }
    with_unit_counts = with_columns(records, lines="1L")
    return aggregate_by_partition(
        with_unit_counts,
        _GROUP_KEY,
        aggregations,
        together=MUNICIPALITY_KEY,
        size=row_count,
        hot="hot",
    )
