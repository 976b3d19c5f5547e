"""Vehicle distribution across municipalities: rankings, concentration, sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.sql import with_columns, aliased_exprs, listed, window_clause
from fleetmix.operators.distribution import sample_proportional_to_size
from fleetmix.operators.ordered import ordered_scan, top_k_per_group
from fleetmix.operators.reshape import unpivot_non_null
from fleetmix.plans.lines import (
    pivot_municipal_fuel,
    pivot_municipal_types,
    filter_valid_fuel,
)
from fleetmix.sources.tables import FUEL, TYPES
from fleetmix.vocabulary import (
    FUEL_COLUMNS,
    MUNICIPALITY_YEAR_KEY,
    STATE_YEAR_KEY,
    TYPE_COLUMNS,
)

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 5_000

# A theta sketch with 2^14 entries is exact up to that many municipalities, and has a standard error
# of 0.8% above that.
SKETCH_BITS = 14

_CLASS_YEAR = ("ano", "combustivel")


def rank_by_electric_share(fuel: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` municipalities by electric share per state-year, ranked by `position`."""
    measures = aliased_exprs(
        electric="eletrico", vehicles="fuel_total", share="eletrico / fuel_total"
    )
    candidates = (
        pivot_municipal_fuel(fuel)
        .filter("eletrico > 0")
        .select(*MUNICIPALITY_YEAR_KEY, *measures)
    )
    order_by = ["share DESC", "electric DESC", "municipio"]
    ranked = top_k_per_group(candidates, STATE_YEAR_KEY, order_by, top_n)
    return ranked.select(
        *STATE_YEAR_KEY, "position", "municipio", "electric", "vehicles", "share"
    )


def compute_concentration(fuel: DataFrame) -> DataFrame:
    """Compute the exact median and Gini index of positive municipal totals per year and fuel class.

    `holding_half` is the minimum number of municipalities that account for half of the vehicles.
    All three metrics are rank-based, so equal totals are grouped first and the distinct values are
    scanned in descending order.
    """
    totals = unpivot_non_null(
        pivot_municipal_fuel(fuel), ["ano"], "combustivel", "size", FUEL_COLUMNS
    )
    size_counts = (
        totals.filter("size > 0")
        .groupBy(*_CLASS_YEAR, "size")
        .agg(*aliased_exprs(ties="count(*)"))
    )
    ranked = ordered_scan(
        with_columns(size_counts, largest_first="-size"),
        _CLASS_YEAR,
        ["largest_first"],
        sums={"places": "ties", "fleet": "ties * size"},
    )
    ranked = with_columns(
        ranked,
        larger="places_so_far - ties",
        short_of_half="fleet_total / 2 - (fleet_so_far - ties * size)",
    )
    middle_value_exprs = (
        f"max(IF(places_so_far >= {rank}, size, NULL))"
        for rank in ("(places_total + 1) DIV 2", "places_total DIV 2 + 1")
    )
    gini_weight_expr = "(places_total - places_so_far - larger)"
    return ranked.groupBy(*_CLASS_YEAR).agg(
        *aliased_exprs(
            municipalities="sum(ties)",
            vehicles="sum(ties * size)",
            median=f"({' + '.join(middle_value_exprs)}) / 2",
            gini=f"sum(size * ties * {gini_weight_expr}) / (sum(ties) * sum(ties * size))",
            holding_half="""min(IF(fleet_so_far >= fleet_total / 2,
                larger + greatest(ceil(short_of_half / size), 0), NULL))""",
        )
    )


def count_reporting_municipalities(fuel: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct count of municipalities with each fuel class.

    Only fixed-size sketches are shuffled. The cumulative count is a union of the yearly sketches.
    """
    sketch_expr = f"theta_sketch_agg(xxhash64(uf, municipio), {SKETCH_BITS})"
    positive_rows = filter_valid_fuel(fuel).filter("quantidade > 0")
    yearly_sketches = positive_rows.groupBy(*_CLASS_YEAR).agg(
        *aliased_exprs(lines="count(*)", seen=sketch_expr)
    )
    cumulative_sketch_expr = f"theta_union_agg(seen, {SKETCH_BITS}) {window_clause(['combustivel'], ['ano'])}"
    return yearly_sketches.select(
        *_CLASS_YEAR,
        "lines",
        *aliased_exprs(
            municipalities="theta_sketch_estimate(seen)",
            municipalities_so_far=f"theta_sketch_estimate({cumulative_sketch_expr})",
        ),
    )


def compute_size_quantiles(types: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the municipal totals per year and vehicle type."""
    totals = unpivot_non_null(
        pivot_municipal_types(types), ["ano"], "tipo", "qtde", TYPE_COLUMNS
    )
    levels_expr = f"array({listed(map(str, QUANTILES.values()))})"
    percentile_expr = f"percentile_approx(qtde, {levels_expr}, {QUANTILE_ACCURACY})"
    aggregated = totals.groupBy("ano", "tipo").agg(
        *aliased_exprs(municipalities="count(*)", found=percentile_expr)
    )
    quantile_exprs = {name: f"found[{index}]" for index, name in enumerate(QUANTILES)}
    return with_columns(aggregated, **quantile_exprs).drop("found")


def find_dominant_municipalities(
    fuel: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Return the municipalities with at least 1/`share_denominator` of their state's vehicles.

    The result is exact. At most `share_denominator` municipalities can qualify, so only that many
    are retained per state-year, along with the state total.
    """
    totals = (
        filter_valid_fuel(fuel)
        .groupingSets([MUNICIPALITY_YEAR_KEY, STATE_YEAR_KEY], *MUNICIPALITY_YEAR_KEY)
        .agg(*aliased_exprs(vehicles="sum(quantidade)"))
    )
    state_total_first_order = ["municipio IS NOT NULL", "vehicles DESC"]
    top_totals = top_k_per_group(
        totals, STATE_YEAR_KEY, state_total_first_order, share_denominator + 1
    )
    state_total_expr = (
        f"max(IF(municipio IS NULL, vehicles, NULL)) {window_clause(STATE_YEAR_KEY)}"
    )
    return with_columns(
        top_totals.drop("position"), state_vehicles=state_total_expr
    ).filter(
        f"municipio IS NOT NULL AND state_vehicles > 0 AND vehicles * {share_denominator} >= state_vehicles"
    )


def draw_weighted_sample(
    fuel: DataFrame, num_draws: int = 10, seed: int = 0
) -> DataFrame:
    """Sample municipalities with `num_draws` draws per state-year, weighted by vehicle count."""
    totals = (
        filter_valid_fuel(fuel)
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(*aliased_exprs(vehicles="sum(quantidade)"))
    )
    candidates = totals.filter("vehicles > 0")
    return sample_proportional_to_size(
        candidates, STATE_YEAR_KEY, "municipio", "vehicles", num_draws, seed
    ).filter("draws > 0")


def top_electric_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten municipalities by electric share for each state and year."""
    return rank_by_electric_share(FUEL.read(spark, data_dir))


def fleet_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each fuel class across municipalities per year."""
    return compute_concentration(FUEL.read(spark, data_dir))


def approx_reporting_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many municipalities report each fuel class, per year and cumulatively."""
    return count_reporting_municipalities(FUEL.read(spark, data_dir))


def approx_fleet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of municipal fleet sizes per year and type."""
    return compute_size_quantiles(TYPES.read(spark, data_dir))


def approx_dominant_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the municipalities with one percent or more of their state's fleet."""
    return find_dominant_municipalities(FUEL.read(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample municipalities for audit, with ten draws per state-year weighted by fleet size."""
    return draw_weighted_sample(FUEL.read(spark, data_dir))
