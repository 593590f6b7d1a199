"""Catalogue of the jobs that read a folder of tables: name -> function(spark, folder).

Used by the command line (``python -m shoplens``) and by the benchmarks; each
function returns a DataFrame (stream jobs run to completion first).
"""

from __future__ import annotations

from shoplens.plans import (activity, categories, columns, orders, recommendations, sessions, users,
                            words)
from shoplens.streaming import category_counts, turnover, word_counts

BATCH_JOBS = {
    "top_categories": categories.top_categories,
    "category_metrics": categories.category_metrics,
    "ranked_categories": categories.ranked_categories,
    "cohort_actions": categories.write_cohort_actions,
    "top_categories_per_day": categories.top_categories_per_day,
    "top_categories_per_city": categories.top_categories_per_city,
    "top_categories_per_age_band": categories.top_categories_per_age_band,
    "top_products": categories.top_products,
    "category_conversion_rates": categories.category_conversion_rates,
    "category_co_orders": categories.category_co_orders,
    "packed_category_metrics": categories.packed_category_metrics,
    "table_preview": categories.table_preview,
    "click_counts": categories.click_counts,
    "order_counts": categories.order_counts,
    "pay_counts": categories.pay_counts,
    "touched_categories": categories.touched_categories,
    "top_sessions_per_top_category": categories.top_sessions_per_top_category,
    "normalize_times": columns.normalize_times,
    "filter_by_time": columns.filter_by_time,
    "elapsed_seconds": columns.elapsed_seconds,
    "hour_buckets": columns.hour_buckets,
    "run_date_stamp": columns.run_date_stamp,
    "unpack_packed_records": columns.unpack_packed_records,
    "update_packed_field": columns.update_packed_field,
    "blank_flags": columns.blank_flags,
    "drop_blank_rows": columns.drop_blank_rows,
    "trim_list_commas": columns.trim_list_commas,
    "pad_codes": columns.pad_codes,
    "cleaned_visit_actions": columns.cleaned_visit_actions,
    "daily_active_users": activity.daily_active_users,
    "daily_unique_users_approx": activity.daily_unique_users_approx,
    "category_unique_users_approx": activity.category_unique_users_approx,
    "first_seen_users": activity.first_seen_users,
    "orphan_actions": activity.orphan_actions,
    "late_actions": activity.late_actions,
    "hourly_action_counts": activity.hourly_action_counts,
    "page_action_counts": activity.page_action_counts,
    "page_jump_rates": activity.page_jump_rates,
    "top_users_by_actions": activity.top_users_by_actions,
    "search_keyword_counts": activity.search_keyword_counts,
    "duplicate_user_profiles": activity.duplicate_user_profiles,
    "session_summary": activity.session_summary,
    "session_funnel": activity.session_funnel,
    "session_step_histogram": activity.session_step_histogram,
    "session_duration_histogram": activity.session_duration_histogram,
    "decoded_orders": orders.decoded_orders,
    "order_message_quarantine": orders.order_message_quarantine,
    "province_order_stats": orders.province_order_stats,
    "top_provinces_by_turnover": orders.top_provinces_by_turnover,
    "repeated_order_ids": orders.repeated_order_ids,
    "province_turnover_deduplicated": orders.province_turnover_deduplicated,
    "late_order_messages": orders.late_order_messages,
    "order_price_quantiles_approx": orders.order_price_quantiles_approx,
    "turnover_report": orders.turnover_report,
    "per_batch_turnover_report": orders.per_batch_turnover_report,
    "publish_orders": orders.publish_orders,
    "top_words": words.top_words,
    "normalized_word_count": words.normalized_word_count,
    "stop_word_hits": words.stop_word_hits,
    "distinct_words_approx": words.distinct_words_approx,
    "frequent_words_approx": words.frequent_words_approx,
    "action_log_profile": activity.action_log_profile,
    "turnover_spikes": orders.turnover_spikes,
    "trending_words": words.trending_words,
    "similar_products": recommendations.similar_products,
    "product_recommendations": recommendations.product_recommendations,
    "unpaid_orders": recommendations.unpaid_orders,
    "sampled_sessions": sessions.sampled_sessions,
    "search_conversions": sessions.search_conversions,
    "peak_concurrent_sessions": sessions.peak_concurrent_sessions,
    "user_portraits": users.user_portraits,
    "user_retention": users.user_retention,
    "user_segments": users.user_segments,
    "likely_buyers": users.likely_buyers,
}

STREAM_JOBS = {
    "province_turnover": turnover.province_turnover,
    "turnover_hash": turnover.turnover_hash,
    "sliding_window_turnover": turnover.sliding_window_turnover,
    "turnover_per_second": turnover.turnover_per_second,
    "batch_word_count": word_counts.batch_word_count,
    "running_word_count": word_counts.running_word_count,
    "running_word_count_filtered": word_counts.running_word_count_filtered,
    "daily_word_count": word_counts.daily_word_count,
    "streaming_category_counts": category_counts.streaming_category_counts,
    "streaming_cohort_category_counts": category_counts.streaming_cohort_category_counts,
}

JOBS = {**BATCH_JOBS, **STREAM_JOBS}
