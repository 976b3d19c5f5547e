"""Record linkage between unmatched and missing municipal reports.

A *report* is one source's total for a municipality and year. It is *unmatched* if the other source
has no report with the same state and name, or if its state is a placeholder or null. A *missing*
report (the `vacancy` column) is expected but absent: the municipality appears in the other source
that year, or in both sources in an adjacent year. A misspelled or misfiled report produces one
unmatched and one missing report of about the same size.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.calendar import is_year, format_year
from fleetmix.functions.counts import row_median
from fleetmix.functions.series import lead_year, lag_year
from fleetmix.functions.sql import with_columns, aliased_exprs, literal
from fleetmix.functions.text import normalise_text, repair_encoding
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize, materialize_with_metrics
from fleetmix.operators.one_edit import one_edit_groups
from fleetmix.operators.ordered import ordered_scan
from fleetmix.operators.reshape import pivot_sums, unpivot_non_null, unstack
from fleetmix.plans.lines import (
    HAS_FUEL_CLASS,
    IS_KEPT_TYPE,
    IS_NOT_PLACEHOLDER_STATE,
    SOURCE_BY_TOTAL_COLUMN,
    is_valid_count,
    union_sources,
)
from fleetmix.sources.stages import year_partition_filter
from fleetmix.sources.tables import read_sources
from fleetmix.vocabulary import MUNICIPALITY_KEY, MUNICIPALITY_YEAR_KEY

# The match score is the ratio of the smaller size to the larger, times each applicable penalty.
ONE_EDIT_WEIGHT = 0.9
UNKNOWN_STATE_WEIGHT = 0.9
NO_ADJACENT_YEAR_WEIGHT = 0.85
MIN_MATCH_SCORE = 0.4

_PARENTHETICAL_PATTERN = r"(?s)(?<=.)\(.*"
_REPORT_COLUMNS = ("tally", *MUNICIPALITY_YEAR_KEY, "vehicles")
_BLOCKING_KEY = ("tally", "ano", "state", "circle", "name_distance")
_STATE_IS_KNOWN = f"uf IS NOT NULL AND {IS_NOT_PLACEHOLDER_STATE}"


def link_unmatched_reports(fuel: DataFrame, types: DataFrame) -> DataFrame:
    """Return each unmatched report with its best-matching missing report, or nulls if none fits.

    Candidates share the source, year and state (any state, if the unmatched report's is unknown).
    Their names are within one edit after normalising encoding, case, accents and whitespace and
    removing parenthetical suffixes. The best match has the highest `score`, which ranges from
    `MIN_MATCH_SCORE` to 1 for a perfect match. `evidence` gives the basis for `expected_vehicles`.
    Several unmatched reports can link to the same missing report, so the links need manual review.

    `reason` is `no_state`, `not_in_other_tally`, or `year_not_covered` if the other source has no
    reports at all for that year. In the last case the report is usually filed correctly.
    """
    year_metrics = {
        source: f"collect_set(IF({total_col} IS NULL, NULL, int(ano)))"
        for total_col, source in SOURCE_BY_TOTAL_COLUMN.items()
    }
    reports = materialize_with_metrics(_build_reports(fuel, types), **year_metrics)
    common_years = set(reports.metrics["fuel"]) & set(reports.metrics["type"])
    reason_expr = f"""CASE WHEN NOT ({_STATE_IS_KNOWN}) THEN 'no_state'
        WHEN {year_partition_filter(common_years)} THEN 'not_in_other_tally' ELSE 'year_not_covered' END"""

    linkable_reports = materialize(
        _add_normalized_names(_find_unmatched_and_gap_edges(reports.frame))
    )
    keys = [*MUNICIPALITY_YEAR_KEY, "state", "name"]
    unmatched = unpivot_non_null(
        linkable_reports.filter("NOT matched"),
        keys,
        "tally",
        "vehicles",
        SOURCE_BY_TOTAL_COLUMN,
    )
    name_blocks = materialize_with_metrics(_assign_name_blocks(linkable_reports))
    unmatched_by_block = lookup_join(unmatched, name_blocks, ["name"], "inner")
    missing_by_block = lookup_join(
        _find_missing_reports(linkable_reports), name_blocks, ["name"], "inner"
    )
    candidates = lookup_join(
        missing_by_block,
        unmatched_by_block.select(*_BLOCKING_KEY).distinct(),
        _BLOCKING_KEY,
        "semi",
    )
    return with_columns(
        _select_best_matches(unmatched_by_block, candidates), reason=reason_expr
    )


def link_unmatched_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link reports found in only one source, or with no known state, to a likely municipality."""
    return link_unmatched_reports(*read_sources(spark, data_dir))


def _build_reports(fuel: DataFrame, types: DataFrame) -> DataFrame:
    records = union_sources(
        fuel.filter(HAS_FUEL_CLASS), types.filter(IS_KEPT_TYPE), MUNICIPALITY_YEAR_KEY
    )
    is_valid = (
        f"{is_valid_count('vehicles')} AND municipio IS NOT NULL AND {is_year('ano')}"
    )
    totals = pivot_sums(
        records.filter(is_valid),
        MUNICIPALITY_YEAR_KEY,
        "tally",
        "vehicles",
        SOURCE_BY_TOTAL_COLUMN,
    )
    return with_columns(
        totals, matched=f"{_STATE_IS_KNOWN} AND fuel_total + type_total IS NOT NULL"
    )


def _find_unmatched_and_gap_edges(reports: DataFrame) -> DataFrame:
    """Return reports that are unmatched or border a year gap, with adjacent years' matched sizes.

    This drops the vast majority of reports, which cannot be on either side of a link.
    """
    columns = {
        "gap_before": f"{lag_year('ano')} IS NULL",
        "gap_after": f"{lead_year('ano')} IS NULL",
    }
    for total_col in SOURCE_BY_TOTAL_COLUMN:
        matched_total = f"IF(matched, {total_col}, NULL)"
        columns[f"{total_col}_nearby"] = row_median(
            [lag_year(matched_total), lead_year(matched_total)]
        )
    return with_columns(reports, **columns).filter(
        "NOT matched OR gap_before OR gap_after"
    )


def _add_normalized_names(reports: DataFrame) -> DataFrame:
    """Add the normalised `state` (null if unknown) and `name` (without a parenthetical suffix)."""
    base_name_expr = f"regexp_replace({repair_encoding('municipio')}, {literal(_PARENTHETICAL_PATTERN)}, '')"
    normalised = reports.withColumns(
        {
            "state": normalise_text(repair_encoding("uf")),
            "name": normalise_text(base_name_expr),
        }
    )
    return with_columns(normalised, state=f"IF({_STATE_IS_KNOWN}, state, NULL)")


def _find_missing_reports(reports: DataFrame) -> DataFrame:
    """Infer missing reports from unmatched reports and from year gaps next to matched reports.

    Each is emitted with its own state and with a null state, so unknown-state reports can match it.
    """

    def missing_report_exprs(
        source: str, year_offset: int, expected_expr: str, evidence_expr: str
    ) -> dict[str, str]:
        year_expr = format_year(f"int(ano) + {year_offset}")
        return {
            "tally": literal(source),
            "ano": year_expr,
            "vehicles": expected_expr,
            "evidence": evidence_expr,
        }

    projections = []
    for total_col, source in SOURCE_BY_TOTAL_COLUMN.items():
        expected_expr = f"IF({total_col} IS NULL, coalesce({total_col}_nearby, fuel_total, type_total), NULL)"
        projections += [
            missing_report_exprs(
                source,
                0,
                expected_expr,
                f"IF({total_col}_nearby IS NULL, 'other_tally', 'both')",
            ),
            missing_report_exprs(
                source,
                -1,
                f"IF(matched AND gap_before, {total_col}, NULL)",
                "'adjacent_years'",
            ),
            missing_report_exprs(
                source,
                1,
                f"IF(matched AND gap_after, {total_col}, NULL)",
                "'adjacent_years'",
            ),
        ]
    named_reports = reports.filter("state IS NOT NULL AND name != ''")
    missing = unstack(
        named_reports, [*MUNICIPALITY_KEY, "state", "name"], projections
    ).filter("vehicles IS NOT NULL")
    packed = with_columns(
        missing, vacancy="struct(uf, municipio, vehicles AS expected, evidence)"
    )
    return with_columns(
        packed.drop(*MUNICIPALITY_KEY, "evidence"), state="explode(array(state, NULL))"
    )


def _assign_name_blocks(reports: DataFrame) -> DataFrame:
    """Assign each name to an exact-match block (`circle`) and to all of its one-edit blocks."""
    names = reports.select("name").distinct()
    fuzzy_blocks = one_edit_groups(names, [], "name", "name").selectExpr(
        "explode(members)", "md5(concat_ws('/', sort_array(members)))", "1"
    )
    return names.selectExpr("name", "name AS circle", "0 AS name_distance").union(
        fuzzy_blocks
    )


def _select_best_matches(unmatched: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select the highest-scoring candidate for each unmatched report.

    With equal penalties the nearest size scores highest, so sorting avoids a pairwise join.
    """
    with_neighbours = ordered_scan(
        unmatched.unionByName(candidates, allowMissingColumns=True),
        _BLOCKING_KEY,
        ["vehicles", "vacancy"],
        nearest={
            "firm": "IF(vacancy.evidence != 'other_tally', vacancy, NULL)",
            "weak": "IF(vacancy.evidence = 'other_tally', vacancy, NULL)",
        },
    )
    neighbours_expr = "explode(array(firm_before, firm_after, weak_before, weak_after))"
    score_expr = f"""(least(vehicles, fit.expected) + 1) / (greatest(vehicles, fit.expected) + 1)
        * IF(name_distance > 0, {ONE_EDIT_WEIGHT}D, 1D)
        * IF(state IS NULL, {UNKNOWN_STATE_WEIGHT}D, 1D)
        * IF(fit.evidence = 'other_tally', {NO_ADJACENT_YEAR_WEIGHT}D, 1D)"""
    meets_threshold = f"fit IS NOT NULL AND score >= {MIN_MATCH_SCORE}"
    match_expr = f"IF({meets_threshold}, struct(score, name_distance, fit), NULL)"
    match_columns = aliased_exprs(
        counterpart_uf="best.fit.uf",
        counterpart_municipio="best.fit.municipio",
        expected_vehicles="best.fit.expected",
        evidence="best.fit.evidence",
        name_distance="best.name_distance",
        score="best.score",
    )
    scored = with_columns(
        with_columns(with_neighbours.filter("vacancy IS NULL"), fit=neighbours_expr),
        score=score_expr,
    )
    return (
        scored.groupBy(*_REPORT_COLUMNS)
        .agg(*aliased_exprs(best=f"max({match_expr})"))
        .select(*_REPORT_COLUMNS, *match_columns)
    )
