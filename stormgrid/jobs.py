"""Registry of jobs by name, used by the CLI and schedulers."""

from stormgrid.plans.audits import exposure, integrity
from stormgrid.plans.delivery import exports, map_windows, public_layers, tiles, traffic
from stormgrid.plans.ingest import feeds, load, sync, updates
from stormgrid.plans.models import estimates
from stormgrid.plans.network import assets, clusters, proximity
from stormgrid.plans.reports import analyst, operations, reliability
from stormgrid.streaming import monitors, polls, pushes

JOBS = {
    job.__name__: job
    for job in (
        load.network_load,
        load.rejected_network_rows,
        sync.outage_sync,
        sync.feeder_sync,
        sync.sync_run_log,
        sync.sync_to_public_map,
        feeds.feed_poll_outcomes,
        feeds.outage_feed_features,
        feeds.outage_feed_mapping,
        feeds.feeder_feed_geometry,
        feeds.feeder_feed_mapping,
        feeds.feed_field_drift,
        feeds.stuck_active_outages,
        feeds.poll_snapshot_changes,
        updates.incremental_outage_pull,
        updates.upsert_outage_updates,
        updates.upsert_outages_keep_known,
        updates.insert_new_outages,
        updates.restore_outages,
        updates.outage_state_history,
        updates.stale_overwrites,
        updates.rejected_outage_updates,
        public_layers.outages_public,
        public_layers.feeders_public,
        public_layers.outage_map_markers,
        public_layers.feeder_map_styles,
        public_layers.public_layer_changes,
        exports.network_export,
        exports.public_features_export,
        exports.redacted_outage_feed,
        exports.public_window_export,
        tiles.outage_tiles,
        tiles.feeder_tiles,
        tiles.vector_tile_archive,
        tiles.tile_band_summary,
        tiles.tile_invalidation,
        map_windows.layer_catalog,
        map_windows.features_in_window,
        map_windows.window_request_counts,
        traffic.tile_cache_hit_rate,
        traffic.tile_transfer_volume,
        traffic.distinct_map_viewers,
        traffic.hot_tiles,
        analyst.cause_summary,
        analyst.voltage_exposure,
        analyst.analyst_map_layers,
        analyst.audience_reconciliation,
        analyst.public_cause_summary,
        analyst.analyst_working_set,
        operations.ops_outages,
        operations.dashboard_indicators,
        operations.outages_by_cause,
        operations.crew_list,
        operations.substation_outage_rollup,
        operations.affected_service_points,
        reliability.reliability_indices,
        reliability.worst_feeders,
        reliability.eta_accuracy,
        reliability.customers_out_timeline,
        reliability.restoration_time_percentiles,
        integrity.update_constraint_violations,
        integrity.orphan_rows,
        integrity.outage_null_profile,
        integrity.sync_health,
        integrity.sync_failure_streaks,
        exposure.public_boundary_audit,
        exposure.served_layer_typing,
        exposure.exposed_accounts,
        exposure.private_layer_requests,
        exposure.grid_privacy_audit,
        assets.layers_to_web_mercator,
        assets.service_drop_lines,
        assets.shift_feeders_to_substations,
        assets.points_along_feeders,
        assets.number_service_points,
        assets.sample_devices,
        assets.feeder_asset_inventory,
        proximity.assets_off_feeder,
        proximity.outage_nearest_device,
        proximity.crew_staging_sites,
        clusters.outage_areas,
        clusters.feeder_connected_groups,
        estimates.restoration_time_model,
        estimates.outage_cause_model,
        estimates.missing_customers_model,
        polls.stream_outage_sync,
        polls.stream_feeder_sync,
        pushes.stream_pushed_public_outages,
        pushes.stream_live_cause_totals,
        monitors.stream_update_quality,
        monitors.stream_sync_staleness,
    )
}
