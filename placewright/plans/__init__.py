"""Job entry points. Each takes a SparkSession, a data directory and optional settings, and returns a DataFrame."""

from placewright.plans.audits.answers import (
    answer_candidates,
    component_type_census,
    flatten_answers,
)
from placewright.plans.audits.messages import decode_requests, validate_result_messages
from placewright.plans.audits.table import (
    doubtful_matches,
    key_scheme_audit,
    location_rule_violations,
    review_sample,
)
from placewright.plans.backlog.queue import (
    pending_locations,
    prioritize_by_demand,
    release_schedule,
)
from placewright.plans.backlog.refresh import (
    failed_call_impact,
    refresh_changes,
    refresh_forecast,
)
from placewright.plans.enrichment.batch import (
    enrich_batch,
    fallback_to_coarser_address,
    lookup_with_provider,
    retry_empty_answers,
)
from placewright.plans.enrichment.corrections import requeue_overtaken_answers
from placewright.plans.enrichment.exchange import (
    bridge_prefixed_results_stream,
    record_answers_stream,
)
from placewright.plans.enrichment.recovery import (
    compact_result_log,
    recover_after_stop,
    reset_in_process,
    resume_worker_from_offsets,
)
from placewright.plans.enrichment.service import (
    apply_result_stream,
    enrich_new_addresses_stream,
    enrich_service,
    geocode_live_service,
    geocode_request_stream,
    queue_yearly_refresh,
    release_and_claim,
    suppress_resends_stream,
)
from placewright.plans.learning.address_parser import learn_address_parser
from placewright.plans.learning.regions import learn_point_regions
from placewright.plans.learning.text_models import predict_country, predict_empty_answer
from placewright.plans.loading.csv_transfer import (
    export_location_csv,
    load_location_csv,
    reconcile_csv_export,
    rejected_csv_records,
)
from placewright.plans.loading.feeds import (
    key_violations,
    register_scraped_addresses,
    upsert_location_changes,
)
from placewright.plans.matching.links import (
    duplicate_location_clusters,
    fuzzy_cache_match,
    linked_entities,
)
from placewright.plans.monitoring.live import (
    hourly_counters_stream,
    lifecycle_replay,
    outage_alerts_stream,
    request_timeouts_stream,
)
from placewright.plans.monitoring.logs import (
    answer_history,
    daily_call_usage,
    request_latency,
    resend_bursts,
    worker_lag,
)
from placewright.plans.reports.cache import (
    approx_age_quantiles,
    column_completeness,
    match_quality_by_country,
    region_rollup,
    result_type_counts,
    status_report,
)
from placewright.plans.reports.scraped import (
    approx_distinct_addresses,
    entity_moves,
    frequent_addresses,
    shared_address_hotspots,
    source_coverage,
)
from placewright.plans.spatial.areas import coordinate_outliers, grid_density
from placewright.plans.spatial.neighbours import (
    dense_point_clusters,
    fill_postal_code_from_nearest,
    nearby_points,
)
from placewright.plans.upkeep.archive import archive_unused_locations
from placewright.plans.upkeep.keys import migrate_location_keys
from placewright.plans.upkeep.retention import (
    compact_location_table,
    expire_cached_answers,
)
from placewright.plans.warehouse.dimensions import (
    enrich_scraped_records,
    place_dimension,
    publish_location_dimension,
)
from placewright.plans.warehouse.directories import (
    abbreviation_table,
    postal_code_directory,
)
from placewright.plans.warehouse.full_load import load_enrich_publish

__all__ = [
    "abbreviation_table",
    "answer_candidates",
    "answer_history",
    "apply_result_stream",
    "approx_age_quantiles",
    "approx_distinct_addresses",
    "archive_unused_locations",
    "bridge_prefixed_results_stream",
    "column_completeness",
    "compact_location_table",
    "compact_result_log",
    "component_type_census",
    "coordinate_outliers",
    "daily_call_usage",
    "decode_requests",
    "dense_point_clusters",
    "doubtful_matches",
    "duplicate_location_clusters",
    "enrich_batch",
    "enrich_new_addresses_stream",
    "enrich_scraped_records",
    "enrich_service",
    "entity_moves",
    "expire_cached_answers",
    "export_location_csv",
    "failed_call_impact",
    "fallback_to_coarser_address",
    "fill_postal_code_from_nearest",
    "flatten_answers",
    "frequent_addresses",
    "fuzzy_cache_match",
    "geocode_live_service",
    "geocode_request_stream",
    "grid_density",
    "hourly_counters_stream",
    "key_scheme_audit",
    "key_violations",
    "learn_address_parser",
    "learn_point_regions",
    "lifecycle_replay",
    "linked_entities",
    "load_enrich_publish",
    "load_location_csv",
    "location_rule_violations",
    "lookup_with_provider",
    "match_quality_by_country",
    "migrate_location_keys",
    "nearby_points",
    "outage_alerts_stream",
    "pending_locations",
    "place_dimension",
    "postal_code_directory",
    "predict_country",
    "predict_empty_answer",
    "prioritize_by_demand",
    "publish_location_dimension",
    "queue_yearly_refresh",
    "reconcile_csv_export",
    "record_answers_stream",
    "recover_after_stop",
    "refresh_changes",
    "refresh_forecast",
    "region_rollup",
    "register_scraped_addresses",
    "rejected_csv_records",
    "release_and_claim",
    "release_schedule",
    "request_latency",
    "request_timeouts_stream",
    "requeue_overtaken_answers",
    "resend_bursts",
    "reset_in_process",
    "result_type_counts",
    "resume_worker_from_offsets",
    "retry_empty_answers",
    "review_sample",
    "shared_address_hotspots",
    "source_coverage",
    "status_report",
    "suppress_resends_stream",
    "upsert_location_changes",
    "validate_result_messages",
    "worker_lag",
]
