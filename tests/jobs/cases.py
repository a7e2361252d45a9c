"""Map each deterministic job to the reference SQL for its expected result."""

from clickmill.jobs.ads import attribution, traffic
from clickmill.jobs.ads import expected as ads_sql
from clickmill.jobs.binlog import changes, continuity, orders, prices
from clickmill.jobs.binlog import expected as binlog_sql
from clickmill.jobs.dashboards import audience, boards, repair, windows
from clickmill.jobs.dashboards import expected as dashboards_sql
from clickmill.jobs.delivery import database, declarations, exports, lake, numbering
from clickmill.jobs.delivery import expected as delivery_sql
from clickmill.jobs.events import expected as events_sql
from clickmill.jobs.events import layouts, registered, routing
from clickmill.jobs.exams import expected as exams_sql
from clickmill.jobs.exams import scores
from clickmill.jobs.products import documents
from clickmill.jobs.products import expected as products_sql
from clickmill.jobs.scripts import expected as scripts_sql
from clickmill.jobs.scripts import running
from clickmill.jobs.users import behaviour, handover, sharing, state, unpaid
from clickmill.jobs.users import expected as users_sql
from clickmill.jobs.weblog import (
    cleaning,
    dated_clicks,
    layers,
    next_day,
    operations,
    parameters,
    records,
)
from clickmill.jobs.weblog import expected as weblog_sql
from clickmill.jobs.widening import clicks, items, sites
from clickmill.jobs.widening import expected as widening_sql

EXPECTED = {
    attribution.conversion_interval_join_job: ads_sql.LABELLED_MATCHES,
    attribution.conversion_attribution_backfill: ads_sql.ALL_MATCHES,
    attribution.last_click_attribution: ads_sql.LAST_CLICKS,
    attribution.offer_conversion_report: ads_sql.OFFER_REPORT,
    traffic.skewed_advertiser_totals: ads_sql.ADVERTISER_TOTALS,
    traffic.checkpoint_restart_totals: ads_sql.OFFER_TOTALS,
    traffic.late_rows_audit: ads_sql.LATE_ROWS,
    changes.binlog_decode: binlog_sql.CHANGED_ROWS,
    changes.binlog_extract_job: binlog_sql.EXTRACTED_CHANGES,
    changes.binlog_append_only_join: binlog_sql.ORDER_INSERTS,
    changes.binlog_retract_stream: binlog_sql.ORDER_CHANGELOG,
    orders.binlog_order_snapshot: binlog_sql.CURRENT_ORDERS,
    orders.order_status_totals: binlog_sql.STATUS_TOTALS,
    orders.zone_sales_dashboard: binlog_sql.SALES_DASHBOARD,
    orders.payment_order_reconciliation: binlog_sql.PAYMENT_RECONCILIATION,
    prices.merchandise_price_history: binlog_sql.PRICE_PERIODS,
    continuity.binlog_gap_audit: binlog_sql.STATUS_GAPS,
    audience.daily_site_visitors: dashboards_sql.SITE_AUDIENCES,
    boards.zone_dashboard_job: dashboards_sql.ZONE_DASHBOARD,
    boards.running_site_totals: dashboards_sql.SITE_TOTALS,
    boards.buffered_merchandise_counts: dashboards_sql.ITEM_COUNTS,
    boards.top_merchandise_per_site: dashboards_sql.TOP_ITEMS,
    repair.midnight_replay_job: dashboards_sql.LAST_DAY_METRICS,
    repair.stream_batch_reconcile_job: dashboards_sql.LIVE_AND_BATCH_METRICS,
    repair.grace_period_report: dashboards_sql.LATE_ARRIVAL_RATES,
    windows.tumbling_window_views: dashboards_sql.VIEW_WINDOWS,
    windows.hopping_window_activity: dashboards_sql.RECENT_ACTIVITY,
    windows.second_preagg_rollup: dashboards_sql.MINUTE_LOAD,
    windows.cumulative_day_window: dashboards_sql.CUMULATIVE_DAILY_METRICS,
    windows.window_changes_only: dashboards_sql.CHANGED_AUDIENCES,
    database.exactly_once_insert_job: delivery_sql.INSERTED_MESSAGES,
    declarations.source_option_overrides: delivery_sql.CONSUMER_COUNTS,
    declarations.catalog_insert_by_name: delivery_sql.LOADED_BY_NAME,
    exports.csv_batch_export: delivery_sql.EXPORTED_ACTIONS,
    lake.raw_lake_archive_job: delivery_sql.ARCHIVE_MANIFEST,
    lake.stream_fan_out: delivery_sql.COPY_SUMMARIES,
    numbering.strided_sequence_source: delivery_sql.SEQUENCE_NUMBERS,
    layouts.event_json_extension_query: events_sql.PAYMENT_REPORT,
    registered.event_schema_drift: events_sql.FIELD_PROFILE,
    routing.event_routing_job: events_sql.ROUTED_BY_LATEST_RULES,
    routing.event_routing_live_rules: events_sql.ROUTED_BY_POINT_IN_TIME_RULES,
    scores.weighted_score_job: exams_sql.WEIGHTED_TOTALS,
    documents.product_json_parse_job: products_sql.PARSED_PRODUCTS,
    documents.product_json_validate_job: products_sql.DOCUMENT_VALIDATION_RESULTS,
    documents.product_store_upsert: products_sql.PRODUCT_STORE,
    behaviour.user_sessions: users_sql.SESSIONS,
    behaviour.purchase_funnel: users_sql.FUNNELS,
    behaviour.daily_retention: users_sql.RETENTION,
    sharing.share_chain_roots: users_sql.INVITATION_CHAINS,
    sharing.share_communities: users_sql.COMMUNITIES,
    state.first_visit_dedup: users_sql.FIRST_VISITS,
    state.last_action_upsert: users_sql.LAST_ACTIONS,
    state.idle_state_action_counts: users_sql.NUMBERED_ACTIONS,
    state.boundary_timer_job: users_sql.TIMER_FIRINGS,
    cleaning.access_log_clean_job: weblog_sql.PUBLISHED_CLICKS,
    cleaning.access_log_csv_decode: weblog_sql.LOG_COLUMNS,
    cleaning.access_log_reject_report: weblog_sql.LINE_OUTCOMES,
    dated_clicks.access_log_sql_job: weblog_sql.DATED_CLICKS,
    layers.layered_warehouse_job: weblog_sql.HOURLY_ZONE_METRICS,
    next_day.next_day_batch_job: weblog_sql.DAILY_SITE_REPORT,
    operations.raw_adhoc_scan_job: weblog_sql.LAST_COMPLETE_DAY_RAW_VIEWS,
    operations.shard_hotspot_report: weblog_sql.SHARD_LOADS,
    parameters.query_string_to_map: weblog_sql.PARAM_MAPS,
    parameters.query_params_to_columns: weblog_sql.PARAM_COLUMNS,
    parameters.query_param_profile: weblog_sql.PARAM_PROFILE,
    parameters.search_terms_daily: weblog_sql.SEARCH_TERMS,
    records.access_log_typed_records: weblog_sql.CLICK_RECORDS,
    clicks.action_json_decode: widening_sql.DECODED_CLICKS,
    items.live_dimension_lookup_job: widening_sql.PRICED_ACTIONS,
    items.on_demand_product_lookup: widening_sql.DESCRIBED_ACTIONS,
    items.multi_dimension_widening: widening_sql.WIDE_ACTIONS,
    sites.site_lookup_job: widening_sql.NAMED_CLICKS,
    sites.cached_site_lookup: widening_sql.SITES_AS_LAST_LOADED,
    sites.widen_upsert_job: widening_sql.SITES_AS_REVISED,
    handover.archive_to_live_handover_job: users_sql.USER_TOTALS,
    running.streaming_sql_script_job: scripts_sql.CAMPAIGN_ZONES,
    unpaid.unpaid_order_alert_job: users_sql.UNPAID_ORDERS,
}
