"""Every job by name, as a function of (spark, input folder) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import analytics, feed, forecast, ingest, models, prices, quality, retail, series
from shelfcast.streaming import feed as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # the monthly store feature job and its steps
    "filter_store": retail.filter_store_job,
    "clamp_negative_sales": retail.clamp_sales_job,
    "join_calendar": retail.join_calendar_job,
    "join_prices": retail.join_prices_job,
    "enrich_daily_sales": retail.enrich_daily_sales,
    "series_mean_price": retail.series_mean_price_job,
    "impute_price_overwrite": retail.impute_price_overwrite_job,
    "impute_price_fill": retail.impute_price_fill_job,
    "aggregate_by_spec": retail.aggregate_by_spec_job,
    "monthly_rollup": retail.monthly_rollup_job,
    "lag_features": retail.lag_features_job,
    "store_monthly_features": retail.store_monthly_features,
    "store_monthly_features_clean": retail.store_monthly_features_clean,
    "monthly_features_by_store": retail.monthly_features_by_store,
    "monthly_lag_features": retail.monthly_lag_features,
    "preview_rows": retail.preview_rows,
    "load_retail_tables": ingest.load_retail_tables,
    "drop_columns": retail.drop_columns_job,
    "rename_columns": retail.rename_columns_job,
    "attach_group_stat": retail.attach_group_stat_job,
    "store_monthly_pipeline": retail.store_monthly_pipeline_job,
    "store_monthly_pipeline_clean": retail.store_monthly_pipeline_clean_job,
    # reports over daily values
    "hierarchy_rollup": analytics.hierarchy_rollup,
    "dept_month_pivot": analytics.dept_month_pivot,
    "revenue_by_store_month": analytics.revenue_by_store_month,
    "top_items_by_revenue": analytics.top_items_by_revenue,
    "yoy_dept_growth": analytics.yoy_dept_growth,
    "store_share_of_state": analytics.store_share_of_state,
    "weekday_profile": analytics.weekday_profile,
    "event_uplift": analytics.event_uplift,
    "snap_uplift": analytics.snap_uplift,
    "weekly_series_sales": analytics.weekly_series_sales,
    "price_elasticity_by_dept": analytics.price_elasticity_by_dept,
    "new_items_by_month": analytics.new_items_by_month,
    "launch_curve": analytics.launch_curve,
    "approx_distinct_items_by_store_day": analytics.approx_distinct_items_by_store_day,
    "approx_sales_quantiles": analytics.approx_sales_quantiles,
    "heavy_hitter_items": analytics.heavy_hitter_items,
    "stratified_series_sample": analytics.stratified_series_sample,
    "store_dept_weekly_rollup": analytics.store_dept_weekly_rollup,
    "assortment_gaps": analytics.assortment_gaps,
    # per-series jobs
    "series_lifecycle": series.series_lifecycle,
    "discontinued_series": series.discontinued_series,
    "zero_sales_streaks": series.zero_sales_streaks,
    "intermittency_profile": series.intermittency_profile,
    "stockout_candidates": series.stockout_candidates,
    "rolling_sales_features": series.rolling_sales_features,
    "sales_anomaly_flags": series.sales_anomaly_flags,
    "training_feature_matrix": series.training_feature_matrix,
    "price_forward_fill": series.price_forward_fill,
    "daily_values_table": series.daily_values_table,
    # prices
    "price_validity_intervals": prices.price_validity_intervals,
    "price_outliers": prices.price_outliers,
    "promo_weeks": prices.promo_weeks,
    "promo_uplift": prices.promo_uplift,
    "price_index_by_store": prices.price_index_by_store,
    "cross_store_price_dispersion": prices.cross_store_price_dispersion,
    "price_change_features": prices.price_change_features,
    "price_quality_report": prices.price_quality_report,
    "unpriced_series": prices.unpriced_series,
    "promo_event_overlap": prices.promo_event_overlap,
    # data quality
    "dedupe_sales_rows": quality.dedupe_sales_rows,
    "sales_key_conflicts": quality.sales_key_conflicts,
    "sales_quality_report": quality.sales_quality_report,
    "quarantine_bad_sales": quality.quarantine_bad_sales,
    "orphan_sales_days": quality.orphan_sales_days,
    "normalize_store_labels": quality.normalize_store_labels,
    "melt_wide_sales": quality.melt_wide_sales,
    "event_catalog": quality.event_catalog,
    "event_distance_features": quality.event_distance_features,
    "combined_daily_history": quality.combined_daily_history,
    # change feed, batch and streaming
    "feed_compact_latest": feed.feed_compact_latest,
    "feed_ingest_latency": feed.feed_ingest_latency,
    "feed_upsert_sales_history": feed.feed_upsert_sales_history,
    "feed_correction_impact": feed.feed_correction_impact,
    "nightly_feature_refresh": feed.nightly_feature_refresh,
    "history_load_diff": feed.history_load_diff,
    "sales_version_history": feed.sales_version_history,
    "feed_day_completeness": feed.feed_day_completeness,
    "sales_drift_report": feed.sales_drift_report,
    "feed_validate_quarantine": streams.feed_validate_quarantine,
    "stream_dedupe_feed": streams.stream_dedupe_feed,
    "stream_late_events": streams.stream_late_events,
    "stream_enrich_feed": streams.stream_enrich_feed,
    "stream_daily_store_totals": streams.stream_daily_store_totals,
    "stream_series_new_day_totals": streams.stream_series_new_day_totals,
    "feed_correction_bursts": streams.feed_correction_bursts,
    "stream_cancelled_sales": streams.stream_cancelled_sales,
    # forecasting
    "seasonal_naive_forecast": forecast.seasonal_naive_forecast,
    "moving_average_forecast": forecast.moving_average_forecast,
    "croston_forecast": forecast.croston_forecast,
    "forecast_accuracy": forecast.forecast_accuracy,
    "forecast_method_selection": forecast.forecast_method_selection,
    "demand_forecast_model": forecast.demand_forecast_model,
    "series_clustering": forecast.series_clustering,
    "quantile_demand_forecast": forecast.quantile_demand_forecast,
    "quantile_forecast_coverage": forecast.quantile_forecast_coverage,
    "hierarchy_reconciliation": forecast.hierarchy_reconciliation,
    "monthly_sales_model": models.monthly_sales_model,
    "new_item_forecast": models.new_item_forecast,
}
