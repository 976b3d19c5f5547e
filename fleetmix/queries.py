"""Registry of all named queries. Each takes `(spark, data_dir)` and returns a DataFrame."""

from fleetmix.plans.estimate.editions import (
    edition_changes,
    edition_impact,
    refresh_fleet_years,
)
from fleetmix.plans.estimate.jobs import fleet_by_type_and_fuel
from fleetmix.plans.estimate.reports import (
    estimate_diagnostics,
    fleet_subtotals,
    fuel_conservation_gap,
    state_factor_influence,
)
from fleetmix.plans.estimate.scenarios import (
    fleet_skipping_blanks,
    fleet_with_state_factors,
)
from fleetmix.plans.estimate.steps import (
    allocate_cars,
    allocate_light_trucks,
    allocate_utility,
    apply_correction,
    assemble_fleet,
    assign_single_fuel,
    correction_factor,
    drop_unknown_states,
    electric_shares,
    recover_electric,
    remove_electric,
    summarize_fuel,
    summarize_types,
    type_fuel_dictionary,
)
from fleetmix.plans.ingest.exports import export_fuel_csv, stage_both_tallies
from fleetmix.plans.ingest.jobs import (
    fleet_from_workbooks,
    harmonize_type_table,
    ingest_fuel_counts,
    ingest_type_counts,
)
from fleetmix.plans.ingest.ledger import ingest_new_type_workbooks, ingest_new_workbooks
from fleetmix.plans.ingest.validation import type_header_drift, validate_workbooks
from fleetmix.plans.learning.forecast import forecast_municipal_fleet
from fleetmix.plans.learning.fuel_mix import learn_fuel_rates, predict_fuel_mix
from fleetmix.plans.learning.imputation import impute_blank_type_counts
from fleetmix.plans.learning.profiles import (
    cluster_fleet_profiles,
    similar_municipalities,
)
from fleetmix.plans.municipal.balancing import (
    rake_to_state_totals,
    scale_to_local_totals,
    spread_capped_flex,
)
from fleetmix.plans.municipal.estimates import (
    downscale_state_fleet,
    municipal_fleet_estimate,
    municipal_pair_bounds,
    nonnegative_fleet,
    rake_municipal_fleet,
)
from fleetmix.plans.municipal.layouts import fuel_line_shares, municipal_fuel_matrix
from fleetmix.plans.municipal.summaries import (
    approx_dominant_municipalities,
    approx_fleet_quantiles,
    approx_reporting_municipalities,
    audit_sample,
    fleet_concentration,
    top_electric_municipalities,
)
from fleetmix.plans.names.linkage import link_unmatched_municipalities
from fleetmix.plans.names.spellings import canonical_place_names, place_name_clusters
from fleetmix.plans.quality.agreement import municipal_tally_gap, state_coverage
from fleetmix.plans.quality.cleaning import clean_municipal_tallies
from fleetmix.plans.quality.losses import (
    match_unknown_fuel_labels,
    match_unknown_type_labels,
    repeated_fuel_keys,
    tally_loss_ledger,
    trace_blank_counts,
)
from fleetmix.plans.quality.repairs import (
    fleet_with_imputed_blanks,
    fleet_with_repaired_spellings,
)
from fleetmix.plans.quality.suspects import score_suspect_reports
from fleetmix.plans.revisions.history import (
    fuel_totals_as_of,
    revision_history,
    revision_impact,
)
from fleetmix.plans.revisions.merge import merge_fuel_revisions
from fleetmix.plans.revisions.releases import publish_fleet_releases
from fleetmix.plans.trends.series import (
    count_spikes,
    fill_missing_years,
    municipal_fuel_growth,
)
from fleetmix.plans.trends.transition import (
    electric_adoption_curves,
    fuel_share_change,
    leading_fuel_spells,
)
from fleetmix.streaming.revised_totals import stream_revised_totals
from fleetmix.streaming.revisions import (
    stream_revision_activity,
    stream_revision_alerts,
    stream_revision_bursts,
)
from fleetmix.streaming.tallies import (
    stream_fleet_estimate,
    stream_fuel_totals,
    stream_type_workbooks,
)

__all__ = [name for name in dir() if not name.startswith("_")]
