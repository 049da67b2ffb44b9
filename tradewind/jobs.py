"""Job registry. Each job takes a SparkSession and a directory of input tables, and returns a DataFrame."""

from tradewind.plans import catalog
from tradewind.plans.fraud import alerts, payments, rings
from tradewind.plans.models import anomalies, demand, outcomes, recommendations
from tradewind.plans.retail import loads, locations, reports, reviews, star
from tradewind.plans.shop import (
    browsing,
    leaders,
    orders,
    schema_drift,
    stock,
    summaries,
    topics,
)
from tradewind.plans.warehouse import (
    build,
    dashboard,
    dimensions,
    fact_reports,
    facts,
    raw,
    staging,
)
from tradewind.streaming import (
    breakdowns,
    consumers,
    exports,
    fraud,
    ingest,
    live,
    monitor,
    order_tracking,
    publishing,
    retention,
    sessions,
    warehouse_feed,
)

_JOBS = (
    breakdowns.window_behavior_breakdown,
    breakdowns.window_order_breakdown,
    consumers.analytics_consumer,
    consumers.inventory_consumer,
    consumers.fraud_consumer,
    consumers.dead_letter_queue,
    consumers.consumers_run_health,
    exports.analytics_summary_export,
    exports.inventory_summary_export,
    exports.fraud_alert_export,
    fraud.fraud_detector,
    fraud.fraud_alerts_all_rules,
    fraud.fraud_window_report,
    fraud.card_testing_bursts,
    ingest.topic_archive,
    publishing.events_to_topics,
    ingest.topic_ingest_typed,
    ingest.event_redelivery_dedup,
    live.live_window_view,
    live.active_users_approx,
    live.trending_products_approx,
    monitor.consumer_live_monitor,
    order_tracking.order_current_state,
    order_tracking.order_payment_match,
    order_tracking.unpaid_orders,
    sessions.sessions_by_gap,
    warehouse_feed.events_to_warehouse,
    warehouse_feed.topics_to_warehouse,
    alerts.alerts_by_severity,
    alerts.top_fraud_users,
    alerts.window_last_alerts,
    payments.repeated_payment_failures,
    payments.payment_amount_quantiles,
    rings.payer_rings,
    rings.alert_link_distance,
    anomalies.payment_anomaly_scores,
    demand.category_demand_forecast,
    outcomes.payment_failure_model,
    outcomes.order_cancellation_model,
    outcomes.retail_delivery_days_model,
    recommendations.product_recommendations,
    loads.retail_strict_load,
    locations.retail_dim_location,
    reports.retail_order_totals,
    reports.retail_category_revenue,
    reports.retail_state_revenue,
    reports.retail_seller_scorecard,
    reports.retail_category_reviews,
    reports.retail_delivery_performance,
    reviews.retail_review_snapshot,
    reviews.retail_review_history,
    reviews.retail_reviews_as_of,
    star.retail_star_build,
    star.retail_dim_customers,
    star.retail_dim_orders,
    star.retail_dim_products,
    star.retail_dim_sellers,
    star.retail_fct_orders,
    star.retail_fct_payments,
    star.retail_fct_products,
    star.retail_fct_reviews,
    browsing.sessions_by_id,
    browsing.conversion_funnel,
    browsing.country_seed_lookup,
    leaders.revenue_by_top_product,
    leaders.fulfillment_by_top_warehouse,
    leaders.top_cancelled_products,
    leaders.dashboard_leaders,
    orders.top_products_by_revenue,
    orders.user_cancellation_rate,
    orders.order_total_check,
    orders.order_lifecycle_violations,
    stock.reserved_stock_ledger,
    stock.warehouse_load_balance,
    summaries.empty_window_fill,
    topics.topic_mix,
    topics.partition_key_skew,
    retention.topic_retention,
    schema_drift.topic_schema_drift,
    catalog.warehouse_catalog,
    build.warehouse_full_build,
    build.warehouse_update,
    build.warehouse_data_tests,
    build.duplicate_alert_ids,
    dashboard.dashboard_kpis,
    dashboard.dashboard_status_breakdown,
    dashboard.dashboard_time_series,
    dashboard.dashboard_alert_feed,
    dashboard.dashboard_export_leaders,
    dimensions.dim_users,
    dimensions.dim_products,
    dimensions.dim_warehouses,
    dimensions.dim_users_snapshot,
    facts.fct_analytics_incremental,
    facts.fct_inventory_incremental,
    facts.fct_inventory_count_key,
    facts.fct_fraud_incremental,
    facts.fct_fraud_lookback,
    raw.export_raw_load,
    staging.stg_analytics,
    staging.stg_inventory,
    staging.stg_fraud_latest,
    fact_reports.fact_revenue_by_product,
    fact_reports.fact_fulfillment_by_warehouse,
    fact_reports.fact_top_cancelled_products,
    fact_reports.fact_alerts_by_severity,
    fact_reports.fact_top_fraud_users,
)

JOBS = {job.__name__: job for job in _JOBS}
