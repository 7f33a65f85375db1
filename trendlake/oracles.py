"""Reference SQL of each job's result, keyed by job name (DuckDB dialect).

The SQL runs over the landed tables registered as views under their own names
and states what the job returns, so tests can compare the two row for row.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from trendlake.plans import (
        catalog, categories, channels, charts, cleaning, history, incremental, landings, network, notifications,
        refresh, serving, text, videos,
    )
    from trendlake.streaming import notifications as streams
    from trendlake.streaming import outcomes

    return {
        "clean_trending_videos": cleaning.CLEAN_TRENDING_VIDEOS_SQL,
        "apply_column_mapping": cleaning.APPLY_COLUMN_MAPPING_SQL,
        "clean_video_categories": cleaning.CLEAN_VIDEO_CATEGORIES_SQL,
        "fill_default_values": cleaning.FILL_DEFAULT_VALUES_SQL,
        "enrich_serving_table": serving.ENRICH_SERVING_TABLE_SQL,
        "incremental_enrich_bookmark": incremental.INCREMENTAL_ENRICH_BOOKMARK_SQL,
        "end_to_end_refresh": refresh.END_TO_END_REFRESH_SQL,
        "register_clean_catalog": catalog.REGISTER_CLEAN_CATALOG_SQL,
        "serving_landing_history": history.SERVING_LANDING_HISTORY_SQL,
        "recover_uncategorized_snapshots": history.RECOVER_UNCATEGORIZED_SNAPSHOTS_SQL,
        "strict_clean_videos": landings.STRICT_CLEAN_VIDEOS_SQL,
        "hold_suspect_snapshots": landings.HOLD_SUSPECT_SNAPSHOTS_SQL,
        "dropped_video_report": serving.DROPPED_VIDEO_REPORT_SQL,
        "category_id_repair_candidates": serving.CATEGORY_ID_REPAIR_CANDIDATES_SQL,
        "count_cast_failures": serving.COUNT_CAST_FAILURES_SQL,
        "normalize_publish_dates": serving.NORMALIZE_PUBLISH_DATES_SQL,
        "landing_audit": serving.LANDING_AUDIT_SQL,
        "snapshot_coverage": serving.SNAPSHOT_COVERAGE_SQL,
        "dedupe_chart_items": charts.DEDUPE_CHART_ITEMS_SQL,
        "top_chart_positions": charts.TOP_CHART_POSITIONS_SQL,
        "top_videos_by_views": charts.TOP_VIDEOS_BY_VIEWS_SQL,
        "day_over_day_growth": charts.DAY_OVER_DAY_GROWTH_SQL,
        "chart_streaks": charts.CHART_STREAKS_SQL,
        "cross_region_reach": charts.CROSS_REGION_REACH_SQL,
        "new_entries_daily": charts.NEW_ENTRIES_DAILY_SQL,
        "chart_churn": charts.CHART_CHURN_SQL,
        "rank_movement": charts.RANK_MOVEMENT_SQL,
        "peak_position": charts.PEAK_POSITION_SQL,
        "snapshot_rank_distribution": charts.SNAPSHOT_RANK_DISTRIBUTION_SQL,
        "viral_threshold_crossings": charts.VIRAL_THRESHOLD_CROSSINGS_SQL,
        "snapshot_summary": charts.SNAPSHOT_SUMMARY_SQL,
        "publish_to_trend_lag": charts.PUBLISH_TO_TREND_LAG_SQL,
        "publish_hour_profile": charts.PUBLISH_HOUR_PROFILE_SQL,
        "language_mix": charts.LANGUAGE_MIX_SQL,
        "category_totals_daily": categories.CATEGORY_TOTALS_DAILY_SQL,
        "region_day_top_category": categories.REGION_DAY_TOP_CATEGORY_SQL,
        "engagement_by_category": categories.ENGAGEMENT_BY_CATEGORY_SQL,
        "category_share_rolling": categories.CATEGORY_SHARE_ROLLING_SQL,
        "hidden_stats_share": categories.HIDDEN_STATS_SHARE_SQL,
        "nonassignable_category_usage": categories.NONASSIGNABLE_CATEGORY_USAGE_SQL,
        "duplicate_category_titles": categories.DUPLICATE_CATEGORY_TITLES_SQL,
        "category_title_history": categories.CATEGORY_TITLE_HISTORY_SQL,
        "channel_leaderboard": channels.CHANNEL_LEADERBOARD_SQL,
        "channel_daily_totals": channels.CHANNEL_DAILY_TOTALS_SQL,
        "channel_region_footprint": channels.CHANNEL_REGION_FOOTPRINT_SQL,
        "object_status_report": notifications.OBJECT_STATUS_REPORT_SQL,
        "route_and_map_keys": notifications.ROUTE_AND_MAP_KEYS_SQL,
        "reconcile_notifications": notifications.RECONCILE_NOTIFICATIONS_SQL,
        "late_arrival_monitor": notifications.LATE_ARRIVAL_MONITOR_SQL,
        "decode_arrival_records": streams.DECODE_ARRIVAL_RECORDS_SQL,
        "dedupe_notifications_stream": streams.DEDUPE_NOTIFICATIONS_STREAM_SQL,
        "arrival_counts_windowed": streams.ARRIVAL_COUNTS_WINDOWED_SQL,
        "snapshot_readiness_stream": streams.SNAPSHOT_READINESS_STREAM_SQL,
        "clean_on_arrival_stream": streams.CLEAN_ON_ARRIVAL_STREAM_SQL,
        "clean_categories_on_arrival_stream": streams.CLEAN_CATEGORIES_ON_ARRIVAL_STREAM_SQL,
        "arrival_outcomes_stream": outcomes.ARRIVAL_OUTCOMES_STREAM_SQL,
        "triggered_enrich_refresh": streams.TRIGGERED_ENRICH_REFRESH_SQL,
        "region_overlap": network.REGION_OVERLAP_SQL,
        "tag_frequency": text.TAG_FREQUENCY_SQL,
        "tag_pair_affinity": text.TAG_PAIR_AFFINITY_SQL,
        "hashtag_counts": text.HASHTAG_COUNTS_SQL,
        "title_word_counts": text.TITLE_WORD_COUNTS_SQL,
        "video_latest_stats": videos.VIDEO_LATEST_STATS_SQL,
    }
