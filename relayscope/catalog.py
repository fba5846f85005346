"""Every job by name, for the command line and for schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from relayscope.learning import (
    bad_record_risk,
    effects,
    next_report,
    rooms,
    root_cause,
    segments,
)
from relayscope.plans import (
    backfill,
    data_quality,
    drills,
    estimates,
    fleet,
    incidents,
    ingest,
    localization,
    maintenance,
    service_quality,
    sessions,
    sql_access,
    stored_blame,
)
from relayscope.streaming import (
    dedupe,
    devices,
    live_sql,
    monitor,
    pairing,
    room_traffic,
    settled_blame,
    silences,
    streaks,
    topics,
)
from relayscope.streaming import ingest as live_ingest
from relayscope.streaming.job import LiveJob

Job = Callable[..., DataFrame]
"""Takes a session and the folder of the input tables, and perhaps ``output_dir`` and further options."""

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "From messages to records": (
        ingest.parse_publish,
        ingest.parse_relay,
        ingest.quarantine_messages,
        ingest.enrich_relay,
        ingest.join_publish_relay,
        ingest.bad_records,
        ingest.minute_counts,
        sql_access.group_sizes_sql,
    ),
    "Blame over the logs": (
        localization.localize_faults,
        localization.server_rollup,
        localization.server_verdicts,
        localization.residual_records,
        localization.device_rollup,
        localization.device_verdicts,
        localization.server_verdicts_nested,
        localization.device_verdicts_nested,
        localization.nested_window_differences,
        localization.window_length_sweep,
        incidents.blame_episodes,
        incidents.episode_impact,
        incidents.blame_escalations,
        incidents.bad_record_causes,
        incidents.server_outages,
    ),
    "Blame over the stored records": (
        stored_blame.localize_from_store,
        stored_blame.localize_tolerant,
        stored_blame.localize_to_fixpoint,
        stored_blame.threshold_sweep,
        stored_blame.repeat_offenders,
        stored_blame.blame_witnesses,
        stored_blame.greedy_top_causes,
        stored_blame.fault_clusters,
        drills.fault_drill,
    ),
    "Live jobs, replayed": (
        monitor.monitor_send_rate_stream,
        monitor.monitor_restart_stream,
        live_sql.live_sql_stream,
        live_ingest.ingest_records_stream,
        live_ingest.refresh_servers_stream,
        settled_blame.blame_alerts_stream,
        settled_blame.localize_event_time_stream,
        pairing.join_across_batches_stream,
        room_traffic.room_traffic_stream,
        dedupe.dedupe_publish_stream,
        streaks.bad_streaks_stream,
        silences.silent_servers_stream,
        devices.device_state_stream,
        devices.device_spells_stream,
        devices.approx_top_bad_senders_stream,
    ),
    "Quality of the service": (
        service_quality.isp_room_quality,
        service_quality.quality_by_region,
        service_quality.server_outliers,
        service_quality.room_hourly_trend,
        service_quality.relay_return_codes,
        service_quality.bad_rate_segments,
        sessions.session_quality,
        sessions.server_handovers,
        sessions.server_peak_sessions,
        estimates.approx_isp_devices,
        estimates.approx_room_reach,
        estimates.approx_rate_quantiles,
        estimates.sample_evidence,
    ),
    "Quality of the data": (
        data_quality.join_coverage,
        data_quality.resend_inflation,
        data_quality.orphan_relays,
        data_quality.publish_field_quality,
        data_quality.arrival_lag,
        data_quality.device_clock_faults,
        data_quality.send_rate_consistency,
        data_quality.roaming_devices,
    ),
    "The server list": (
        fleet.load_server_info,
        fleet.reconcile_servers,
        fleet.suggest_server_rooms,
        fleet.server_history,
        fleet.stale_list_impact,
    ),
    "Upkeep of the record table": (
        maintenance.repair_server_cells,
        maintenance.repair_late_relays,
        maintenance.expire_old_records,
        maintenance.export_store_cells,
        backfill.rebuild_log_files,
    ),
    "Learned models": (
        root_cause.probabilistic_root_cause,
        effects.server_device_effects,
        bad_record_risk.predict_bad_records,
        next_report.predict_next_report_stream,
        rooms.forecast_room_load,
        rooms.recommend_rooms,
        rooms.learn_room_baselines,
        segments.segment_devices,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}

LIVE_JOBS: dict[str, type[LiveJob]] = {
    "monitor": monitor.SendRateMonitor,
    "standing-query": live_sql.StandingQuery,
    "topic-monitor": topics.TopicMonitor,
    "ingest": live_ingest.RecordIngest,
    "joined-log": live_ingest.JoinedRecordLog,
    "alerts": settled_blame.BlameAlerts,
    "event-time-blame": settled_blame.EventTimeBlame,
    "pairs": pairing.PairAcrossBatches,
    "room-traffic": room_traffic.RoomTraffic,
    "dedupe": dedupe.DedupeReports,
    "streaks": streaks.BadStreaks,
    "silences": silences.SilentServers,
    "device-state": devices.DeviceState,
    "device-spells": devices.DeviceSpells,
    "top-bad-senders": devices.TopBadSenders,
    "next-report-risk": next_report.NextReportRisk,
}
