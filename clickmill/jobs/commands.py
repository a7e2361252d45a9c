"""Registry of jobs exposed as CLI commands."""

from clickmill.jobs.ads import attribution, propensity, traffic
from clickmill.jobs.binlog import changes, continuity, orders, prices, upserts
from clickmill.jobs.dashboards import audience, boards, repair, windows
from clickmill.jobs.delivery import (
    database,
    declarations,
    exports,
    lake,
    numbering,
    shards,
)
from clickmill.jobs.events import (
    binary,
    layouts,
    registered,
    relay,
    routing,
    versioned,
    wide,
)
from clickmill.jobs.exams import scores
from clickmill.jobs.products import documents
from clickmill.jobs.scripts import running
from clickmill.jobs.users import behaviour, handover, sharing, state, unpaid
from clickmill.jobs.weblog import (
    cleaning,
    dated_clicks,
    layers,
    next_day,
    operations,
    parameters,
)
from clickmill.jobs.widening import items, sites

COMMANDS = (
    cleaning.clean_access_log,
    cleaning.decode_access_log,
    cleaning.report_rejects,
    dated_clicks.load_dated_clicks,
    layers.run_warehouse_layers,
    next_day.build_daily_report,
    operations.scan_raw_log,
    operations.estimate_response_times,
    operations.report_hot_shards,
    parameters.profile_params,
    parameters.count_search_terms,
    relay.relay_events,
    routing.route_events,
    routing.route_events_on_arrival,
    layouts.store_as_key_values,
    layouts.store_with_map,
    layouts.store_with_json,
    layouts.report_payments,
    wide.load_wide_events,
    wide.describe_wide_events,
    binary.transcode_events,
    registered.profile_members,
    registered.register_schema,
    registered.register_shop_schemas,
    registered.decode_registered,
    versioned.decode_by_versions,
    changes.decode_binlog,
    changes.extract_binlog,
    changes.append_order_changes,
    changes.publish_order_changelog,
    upserts.publish_keyed_changes,
    orders.mirror_orders,
    orders.total_orders_by_status,
    orders.feed_sales_board,
    orders.reconcile_payments,
    prices.build_price_history,
    continuity.find_lost_changes,
    documents.parse_products,
    documents.validate_products,
    documents.store_products,
    sites.look_up_site_names,
    sites.widen_from_cached_sites,
    sites.widen_and_revise,
    items.price_actions,
    items.describe_actions,
    items.build_wide_actions,
    boards.feed_zone_board,
    boards.total_sites,
    boards.count_items,
    boards.rank_items,
    windows.count_views,
    windows.track_recent_activity,
    windows.roll_up_load,
    windows.draw_day_curves,
    windows.send_changed_figures,
    audience.count_site_audiences,
    audience.estimate_site_visitors,
    audience.sketch_site_visitors,
    audience.estimate_zone_visitors,
    repair.replay_day,
    repair.count_days_live,
    repair.count_days_in_batch,
    repair.compare_live_with_batch,
    repair.weigh_grace_periods,
    repair.find_hot_keys,
    state.keep_first_visits,
    state.keep_last_actions,
    state.number_actions,
    state.fire_timers,
    unpaid.alert_unpaid_orders,
    handover.hand_over_user_totals,
    behaviour.cut_sessions,
    behaviour.count_funnel,
    behaviour.measure_retention,
    sharing.trace_invitations,
    sharing.find_communities,
    attribution.match_conversions,
    attribution.backfill_matches,
    attribution.credit_last_clicks,
    attribution.report_offers,
    propensity.learn_propensity,
    traffic.total_advertisers,
    traffic.total_offers,
    traffic.audit_late_rows,
    database.insert_messages,
    declarations.count_event_types,
    declarations.load_warehouse_table,
    exports.export_csv,
    exports.export_json,
    lake.archive_raw_feeds,
    lake.list_archive,
    lake.copy_conversions,
    lake.compare_copies,
    shards.shard_by_key,
    shards.keep_sharding_by_key,
    shards.rebalance_log,
    shards.keep_rebalancing_log,
    numbering.issue_numbers,
    scores.total_scores,
    running.run_sql_script,
)
