"""Compare the published estimate with one computed after fixing data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import null_to_nan, is_missing, sum_or_zero
from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize, materialize_with_metrics
from fleetmix.operators.reshape import unstack
from fleetmix.plans.estimate.scenarios import compare_before_and_after
from fleetmix.plans.learning.imputation import impute_type_totals
from fleetmix.plans.lines import union_sources
from fleetmix.plans.names.respelling import repair_label_expr, repair_state_names
from fleetmix.sources.tables import read_sources
from fleetmix.vocabulary import MUNICIPALITY_YEAR_KEY, STATE_YEAR_KEY


def estimate_with_respelling(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Compute the estimate before and after correcting malformed state names and misspelled labels.

    Without correction, a state that one source spells differently in a year loses all of its
    fuel-dependent cells. Rows are aggregated first because corrections are expensive.
    """
    group_key = ["tally", *STATE_YEAR_KEY, "label"]
    aggregations = aliased_exprs(
        vehicles=f"sum({null_to_nan('vehicles')})", lines="count(*)"
    )
    totals = materialize(
        union_sources(fuel, types, STATE_YEAR_KEY)
        .groupBy(*group_key)
        .agg(*aggregations)
    )
    original_exprs = {"edit": "'removed'", "uf": "uf", "label": "label"}
    repaired_exprs = {
        "edit": "'added'",
        "uf": "repaired_uf",
        "label": repair_label_expr("tally", "label"),
    }
    with_repaired_states = lookup_join(totals, repair_state_names(totals), ["uf"])
    changes = unstack(
        with_repaired_states,
        ["tally", "ano", "vehicles"],
        [original_exprs, repaired_exprs],
    )
    return compare_before_and_after(
        with_columns(
            changes.filter("tally = 'fuel'"), combustivel="label", quantidade="vehicles"
        ),
        with_columns(changes.filter("tally = 'type'"), tipo="label", qtde="vehicles"),
    )


def estimate_with_imputation(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Compute the estimate before and after imputing municipal type totals with missing counts.

    Unlike dropping missing counts, this keeps those vehicles in their state and type. An imputed
    total is never less than the sum of its known counts. Missing counts with no municipality or
    year have no time series to impute from, and are dropped.
    """
    key = [*MUNICIPALITY_YEAR_KEY, "tipo"]
    imputed = materialize_with_metrics(
        impute_type_totals(types, hold_out_one_in=None).select(*key, "imputed")
    )
    edit_expr = f"IF(imputed IS NOT NULL OR {is_missing('qtde')}, 'removed', 'kept')"
    with_imputed = lookup_join(types, imputed, key)
    replacement_aggs = aliased_exprs(
        qtde=f"greatest(rint(max(imputed)), {sum_or_zero('qtde')})", edit="'added'"
    )
    replacement_rows = (
        with_imputed.filter("imputed IS NOT NULL").groupBy(*key).agg(*replacement_aggs)
    )
    edited_types = with_imputed.select(
        *key, "qtde", *aliased_exprs(edit=edit_expr)
    ).union(replacement_rows)
    return compare_before_and_after(with_columns(fuel, edit="'kept'"), edited_types)


def fleet_with_repaired_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet after correcting malformed state names and misspelled labels."""
    return estimate_with_respelling(*read_sources(spark, data_dir))


def fleet_with_imputed_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet with missing type counts imputed, so they no longer invalidate a year."""
    return estimate_with_imputation(*read_sources(spark, data_dir))
