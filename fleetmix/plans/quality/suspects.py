"""Anomaly scoring for municipal reports (one source's rows for a municipality and year)."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.counts import strict_row_sum, quantized_median, or_zero
from fleetmix.functions.sql import (
    with_columns,
    aliased_exprs,
    listed,
    literal,
    window_clause,
)
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize, materialize_with_metrics
from fleetmix.operators.ordered import ordered_scan
from fleetmix.operators.reshape import unstack
from fleetmix.plans.lines import pivot_municipal_sources, shares
from fleetmix.sources.tables import read_sources
from fleetmix.vocabulary import (
    FUEL_COLUMNS,
    MUNICIPALITY_KEY,
    MUNICIPALITY_YEAR_KEY,
    STATE_YEAR_KEY,
    TYPE_COLUMNS,
)

ANOMALY_SIGNALS = (
    "size_vs_history",
    "mix_vs_history",
    "mix_vs_peers",
    "size_vs_other_tally",
)

# Deviations of a few percent are normal, even when the other reports vary very little.
MIN_TYPICAL_DEVIATION = 0.05

_SHARE_COLUMNS = tuple(f"share_{index}" for index in range(len(TYPE_COLUMNS)))
_PEER_GROUP_KEY = ("tally", *STATE_YEAR_KEY)
_REPORT_COLUMNS = ("tally", *MUNICIPALITY_YEAR_KEY, "vehicles")


def rank_reports_by_anomaly_score(municipal_totals: DataFrame) -> DataFrame:
    """Give each report from `pivot_municipal_sources` four signals, a `score` and a `position`.

    Size signals are absolute log ratios. Mix signals are total variation distances: the fraction of
    the fleet that would have to change class or type. Each signal is scaled by its median over all
    reports, and is null if there is no baseline. `score` is their Euclidean norm, `reason` names
    the largest signal, and `position` is the 1-based rank within the source.
    """
    deviations = materialize_with_metrics(
        _compute_deviations(_unpivot_reports(municipal_totals)),
        **{s: quantized_median(s) for s in ANOMALY_SIGNALS},
    )
    typical_deviations = {
        s: max(deviations.metrics[s] or 0, MIN_TYPICAL_DEVIATION)
        for s in ANOMALY_SIGNALS
    }
    scaled = with_columns(
        deviations.frame,
        **{s: f"{s} / {typical_deviations[s]}D" for s in ANOMALY_SIGNALS},
    )
    signal_structs = (
        f"struct({or_zero(s)} AS size, {literal(s)} AS name)" for s in ANOMALY_SIGNALS
    )
    scored = with_columns(
        scaled,
        score=f"sqrt({strict_row_sum(f'pow({or_zero(signal)}, 2)' for signal in ANOMALY_SIGNALS)})",
        reason=f"IF(score > 0, greatest({listed(signal_structs)}).name, NULL)",
        worst_first="-score",
    )
    ranked = ordered_scan(
        scored,
        ["tally"],
        ["worst_first", *MUNICIPALITY_YEAR_KEY],
        sums={"reports": "1"},
    )
    return ranked.selectExpr(
        *_REPORT_COLUMNS,
        *ANOMALY_SIGNALS,
        "score",
        "reason",
        "reports_so_far AS position",
    )


def score_suspect_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's reports by their deviation from history, peers and the other source."""
    return rank_reports_by_anomaly_score(
        pivot_municipal_sources(*read_sources(spark, data_dir))
    )


def _unpivot_reports(municipal_totals: DataFrame) -> DataFrame:
    def source_exprs(
        source: str, columns: Iterable[str], total_col: str, other_total_col: str
    ) -> dict[str, str]:
        return {
            "tally": literal(source),
            "vehicles": total_col,
            "log_ratio": f"log1p({total_col}) - log1p({other_total_col})",
            **dict.fromkeys(_SHARE_COLUMNS, "0D"),
            **dict(zip(_SHARE_COLUMNS, shares(columns, total_col).values())),
        }

    projections = [
        source_exprs("fuel", FUEL_COLUMNS, "fuel_total", "type_total"),
        source_exprs("type", TYPE_COLUMNS, "type_total", "fuel_total"),
    ]
    return unstack(
        materialize(municipal_totals), MUNICIPALITY_YEAR_KEY, projections
    ).filter("vehicles IS NOT NULL")


def _compute_deviations(reports: DataFrame) -> DataFrame:
    """Compute the unscaled anomaly signals for each report.

    History signals use the more similar of two neighbouring reports, so an outlier does not inflate
    its neighbours' scores.
    """
    peer_baselines = reports.groupBy(*_PEER_GROUP_KEY).agg(
        *aliased_exprs(
            usual_mix=f"array({listed(f'avg({share})' for share in _SHARE_COLUMNS)})",
            usual_log_ratio=quantized_median("log_ratio"),
        )
    )
    year_window = window_clause(["tally", *MUNICIPALITY_KEY], ["ano"])
    features_expr = (
        f"struct(log1p(vehicles) AS size, array({listed(_SHARE_COLUMNS)}) AS mix)"
    )
    with_baselines = with_columns(
        with_columns(
            lookup_join(reports, peer_baselines, _PEER_GROUP_KEY), own=features_expr
        ),
        earlier=f"coalesce(lag(own) {year_window}, lead(own, 2) {year_window})",
        later=f"coalesce(lead(own) {year_window}, lag(own, 2) {year_window})",
    )
    return with_baselines.select(
        *_REPORT_COLUMNS,
        *aliased_exprs(
            size_vs_history="least(abs(own.size - earlier.size), abs(own.size - later.size))",
            mix_vs_history=f"least({_mix_distance_expr('earlier.mix')}, {_mix_distance_expr('later.mix')})",
            mix_vs_peers=_mix_distance_expr("usual_mix"),
            size_vs_other_tally="abs(log_ratio - usual_log_ratio)",
        ),
    )


def _mix_distance_expr(baseline_mix: str) -> str:
    return f"{strict_row_sum(f'abs(own.mix[{i}] - {baseline_mix}[{i}])' for i in range(len(_SHARE_COLUMNS)))} / 2"
