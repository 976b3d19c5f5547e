"""Reports on rows that are excluded from the estimate or double-counted in it."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetmix.functions.counts import finite_or_null, is_missing, sum_or_zero
from fleetmix.functions.sql import with_columns, aliased_exprs, listed, is_in
from fleetmix.functions.text import nearest_label
from fleetmix.operators.joins import fits_broadcast, lookup_join
from fleetmix.operators.lineage import materialize, materialize_with_metrics
from fleetmix.operators.reshape import unstack
from fleetmix.plans.lines import (
    FUEL_CLASS,
    IS_KEPT_TYPE,
    IS_NOT_PLACEHOLDER_STATE,
    filter_fuel_for_estimate,
    filter_types_for_estimate,
    union_sources,
)
from fleetmix.sources.tables import FUEL, TYPES, read_sources
from fleetmix.vocabulary import (
    FUEL_CLASS_BY_LABEL,
    FUEL_KEY,
    SUPPORTED_TYPES,
    MUNICIPALITY_YEAR_KEY,
    STATE_YEAR_KEY,
)

MAX_EDIT_DISTANCE = 2
MAX_LABEL_COLUMNS = 32

# Memory cost of one (hash, count) aggregation row, measured in additional count columns.
_COUNTS_PER_ROW = 6
_KEY_HASH = "xxhash64(report, combustivel)"
_BLANK_AND_KNOWN_AGGS = {
    "blanks": f"count_if({is_missing('vehicles')})",
    "known": sum_or_zero("vehicles"),
}


def summarize_record_outcomes(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Count rows and vehicles per source, year and outcome.

    The outcome (`fate`) is `used` or the first applicable exclusion reason. `voided` rows are
    valid, but belong to a total that includes a missing count.
    """
    records = union_sources(
        with_columns(fuel, combustivel=FUEL_CLASS),
        with_columns(types, tipo=f"IF({IS_KEPT_TYPE}, tipo, NULL)"),
        STATE_YEAR_KEY,
    )
    totals = records.groupBy("tally", *STATE_YEAR_KEY, "label").agg(
        *aliased_exprs(size="count(*)", **_BLANK_AND_KNOWN_AGGS)
    )
    drop_reason_expr = f"""CASE WHEN NOT {IS_NOT_PLACEHOLDER_STATE} THEN 'placeholder_state'
        WHEN tally = 'fuel' AND (ano IS NULL OR uf IS NULL) THEN 'missing_key'
        WHEN label IS NULL THEN 'other_label' END"""
    missing_count_exprs = {
        "fate": "coalesce(dropped, 'blank_count')",
        "lines": "blanks",
        "vehicles": "0D",
    }
    known_count_exprs = {
        "fate": "coalesce(dropped, IF(blanks > 0, 'voided', 'used'))",
        "lines": "size - blanks",
        "vehicles": "known",
    }
    return (
        unstack(
            with_columns(totals, dropped=drop_reason_expr),
            ["tally", "ano"],
            [missing_count_exprs, known_count_exprs],
        )
        .filter("lines > 0")
        .groupBy("tally", "ano", "fate")
        .agg(*aliased_exprs(lines="sum(lines)", vehicles="sum(vehicles)"))
    )


def locate_blank_counts(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Locate missing counts, with the blank and vehicle totals of the scope each one invalidates.

    A missing fuel count invalidates its state's total for that fuel class. A missing type count
    invalidates its year's factor, so its scope is the whole year.
    """

    def select_with_scope(
        df: DataFrame, source: str, scope_expr: str, label_col: str, count_col: str
    ) -> DataFrame:
        # Keep detail columns only for missing counts, so other rows aggregate before the shuffle.
        detail_columns = {"uf": "uf", "municipio": "municipio", "label": label_col}
        masked_columns = {
            name: f"IF({is_missing(count_col)}, {column}, NULL)"
            for name, column in detail_columns.items()
        }
        return df.select(
            "ano",
            *aliased_exprs(
                tally=f"'{source}'",
                scope=scope_expr,
                **masked_columns,
                vehicles=count_col,
            ),
        )

    classified_fuel = filter_fuel_for_estimate(
        with_columns(fuel, raw_label="combustivel")
    )
    fuel_records = select_with_scope(
        classified_fuel,
        "fuel",
        "concat(combustivel, '/', uf)",
        "raw_label",
        "quantidade",
    )
    records = fuel_records.union(
        select_with_scope(
            filter_types_for_estimate(types), "type", "''", "tipo", "qtde"
        )
    )
    scope_key = ["tally", "ano", "scope"]
    totals = materialize(
        records.groupBy(*scope_key, "uf", "municipio", "label").agg(
            *aliased_exprs(**_BLANK_AND_KNOWN_AGGS)
        )
    )
    scope_totals = totals.groupBy(*scope_key).agg(
        *aliased_exprs(scope_blanks="sum(blanks)", scope_vehicles="sum(known)")
    )
    return lookup_join(totals.filter("blanks > 0"), scope_totals, scope_key).select(
        "tally",
        *MUNICIPALITY_YEAR_KEY,
        "label",
        "blanks",
        "scope_blanks",
        "scope_vehicles",
    )


def find_unknown_labels(
    records: DataFrame, label_col: str, count_col: str, known_labels: Collection[str]
) -> DataFrame:
    """Return labels not in `known_labels`, with row and vehicle counts and suggested corrections."""
    totals = (
        records.filter(f"NOT {is_in(label_col, known_labels)}")
        .groupBy(label_col)
        .agg(*aliased_exprs(lines="count(*)", vehicles=sum_or_zero(count_col)))
    )
    return with_columns(
        totals,
        nearest=nearest_label(label_col, known_labels),
        distance="nearest.distance",
        suggestion=f"IF(distance <= {MAX_EDIT_DISTANCE}, nearest.label, NULL)",
    ).drop("nearest")


def find_duplicate_keys(fuel: DataFrame) -> DataFrame:
    """Return keys with multiple rows. `surplus` is the vehicle count added by exact duplicates.

    Most keys are unique. Counting key hashes filters those out first, so their string columns are
    rarely shuffled. `report` is the hash of a municipality and year.
    """
    with_report_hash = with_columns(
        fuel, report=f"xxhash64({listed(MUNICIPALITY_YEAR_KEY)})"
    )
    records = with_columns(
        with_report_hash, quantidade=finite_or_null("quantidade"), key=_KEY_HASH
    )
    duplicate_hashes = materialize_with_metrics(_find_duplicate_hashes(records))
    value_counts = (
        lookup_join(
            records.drop("report"),
            duplicate_hashes,
            ["key"],
            "semi",
            sparse=not fits_broadcast(duplicate_hashes),
        )
        .groupBy(*FUEL_KEY, "quantidade")
        .agg(*aliased_exprs(copies="count(*)"))
    )
    measures = aliased_exprs(
        lines="sum(copies)",
        distinct_counts="count(*)",
        vehicles=sum_or_zero("quantidade * copies"),
        surplus=sum_or_zero("quantidade * (copies - 1)"),
    )
    return value_counts.groupBy(*FUEL_KEY).agg(*measures).filter("lines > 1")


def tally_loss_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise which rows of both sources are used in the estimate, and why others are excluded."""
    return summarize_record_outcomes(*read_sources(spark, data_dir))


def trace_blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate missing counts, with the number of vehicles each one excludes from the estimate."""
    return locate_blank_counts(*read_sources(spark, data_dir))


def match_unknown_fuel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fuel labels that map to no class, and suggest a known label for likely typos."""
    return find_unknown_labels(
        FUEL.read(spark, data_dir), "combustivel", "quantidade", FUEL_CLASS_BY_LABEL
    )


def match_unknown_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unsupported vehicle types, and suggest a supported type for likely typos."""
    return find_unknown_labels(
        TYPES.read(spark, data_dir), "tipo", "qtde", SUPPORTED_TYPES
    )


def repeated_fuel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the fuel source."""
    return find_duplicate_keys(FUEL.read(spark, data_dir))


def _find_duplicate_hashes(records: DataFrame) -> DataFrame:
    """Return the hashed `key` of each `report` and label pair that has multiple rows.

    Labels from `_choose_pivot_labels` are pivoted into count columns, so a task shuffles one row
    per report for all of them. Any other label, or null, gets its own row and is counted in
    column 0.
    """
    pivot_labels = _choose_pivot_labels(records)
    if not pivot_labels:
        return records.groupBy("key").count().filter("count > 1").select("key")
    labels_array = lit(pivot_labels)
    indexed = with_columns(
        records.select("report", "combustivel", labels_array.alias("usual")),
        column="coalesce(array_position(usual, combustivel), 0)",
        other="IF(column = 0, combustivel, NULL)",
    )
    count_exprs = listed(
        f"count_if(column = {index})" for index in range(len(pivot_labels) + 1)
    )
    pivoted = indexed.groupBy("report", "other").agg(
        *aliased_exprs(counts=f"array({count_exprs})")
    )
    unpivoted = pivoted.selectExpr(
        "report", "other", "posexplode(counts) AS (column, lines)"
    )
    duplicates = unpivoted.filter("lines > 1").withColumn("usual", labels_array)
    labelled = with_columns(
        duplicates, combustivel="IF(column = 0, other, get(usual, column - 1))"
    )
    return labelled.select(*aliased_exprs(key=_KEY_HASH))


def _choose_pivot_labels(records: DataFrame) -> list[str]:
    """Choose the labels that are cheaper to count as columns than as rows.

    The choice affects only performance. Source files list a municipality's yearly report in
    contiguous rows. If those rows are spread over many partitions instead, the pivoted rows would
    be sparse, so no label is chosen.
    """
    stats_exprs = aliased_exprs(
        size="count(*)",
        reports="approx_count_distinct(report)",
        keys="approx_count_distinct(key)",
        commonest=f"approx_top_k(combustivel, {MAX_LABEL_COLUMNS})",
    )
    per_partition = with_columns(
        records, report="xxhash64(report, spark_partition_id())"
    )
    row_count, report_count, key_count, top_labels = (
        with_columns(per_partition, key=_KEY_HASH).agg(*stats_exprs).first()
    )
    min_count = report_count / MAX_LABEL_COLUMNS
    frequent_labels = {
        label: count
        for label, count in top_labels
        if label is not None and count >= min_count
    }
    pivoted_row_count = report_count + row_count - sum(frequent_labels.values())
    is_pivot_cheaper = (
        pivoted_row_count * (_COUNTS_PER_ROW + len(frequent_labels))
        < key_count * _COUNTS_PER_ROW
    )
    return list(frequent_labels) if is_pivot_cheaper else []
