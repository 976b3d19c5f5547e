"""One-year-ahead forecasts of vehicle counts per municipality and fuel class."""

from pyspark.sql import DataFrame, SparkSession

from fleetmix.functions.calendar import format_year
from fleetmix.functions.counts import quantized_median, or_zero, row_median
from fleetmix.functions.series import YEAR_WINDOW, lead_year, lag_year
from fleetmix.functions.sql import with_columns, aliased_exprs
from fleetmix.operators.joins import lookup_join
from fleetmix.operators.lineage import materialize_with_metrics
from fleetmix.operators.reshape import unpivot_measures
from fleetmix.plans.lines import pivot_municipal_fuel
from fleetmix.sources.tables import FUEL
from fleetmix.vocabulary import FUEL_COLUMNS, MUNICIPALITY_KEY

# Cap on a municipality's absolute annual drift; larger values are assumed to be reporting errors.
MAX_DRIFT = 0.25


def forecast_one_year_ahead(fuel: DataFrame) -> DataFrame:
    """Return a `forecast` for the latest year, with its `actual` count, and for the next year.

    The `previous` year's count is grown by its class's most recent median growth across
    municipalities, plus the municipality's drift: its median growth to date in excess of the
    national trend. Medians are robust to data entry errors, and each forecast uses only the years
    before its target.
    """
    growth_exprs = {
        f"{name}_growth": f"ln({name}) - ln({lag_year(name)})" for name in FUEL_COLUMNS
    }
    series = materialize_with_metrics(
        with_columns(pivot_municipal_fuel(fuel), **growth_exprs),
        latest="coalesce(max(int(ano)), 0)",
    )
    trend_exprs = {
        f"{name}_trend": or_zero(quantized_median(f"{name}_growth"))
        for name in FUEL_COLUMNS
    }
    national_trends = series.frame.groupBy("ano").agg(*aliased_exprs(**trend_exprs))
    excess_growth = row_median(f"{name}_growth - {name}_trend" for name in FUEL_COLUMNS)
    with_excess = with_columns(
        lookup_join(series.frame, national_trends, ["ano"]), excess=excess_growth
    )
    drift = or_zero(f"percentile(excess, 0.5) {YEAR_WINDOW}")
    forecast_origins = with_columns(
        with_excess,
        drift=f"least(greatest({drift}, -{MAX_DRIFT}D), {MAX_DRIFT}D)",
        target=format_year("int(ano) + 1"),
        **{f"{name}_next": lead_year(name) for name in FUEL_COLUMNS},
    ).filter(f"int(ano) >= {series.metrics['latest'] - 1}")

    def build_forecast_exprs(name: str) -> dict[str, str]:
        forecast = f"{name} * exp({name}_trend + drift)"
        return {"previous": name, "actual": f"{name}_next", "forecast": forecast}

    forecasts = unpivot_measures(
        forecast_origins,
        ["target", *MUNICIPALITY_KEY],
        "combustivel",
        FUEL_COLUMNS,
        build_forecast_exprs,
    )
    return forecasts.filter("previous IS NOT NULL").withColumnRenamed("target", "ano")


def forecast_municipal_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast municipal counts per fuel class one year ahead, backtesting on the latest year."""
    return forecast_one_year_ahead(FUEL.read(spark, data_dir))
