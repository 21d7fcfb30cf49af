"""Every batch job by name, for the command line and for listing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlens.plans import approx, dumps, hashtags, quality, replies, tables, topics, trends, users

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # hashtags
    "top_hashtags_global": hashtags.top_hashtags_global,
    "top_hashtags_country": hashtags.top_hashtags_country,
    "hashtags_raw_text": hashtags.hashtags_raw_text,
    "hashtags_raw_row": hashtags.hashtags_raw_row,
    "hashtags_cased_row": hashtags.hashtags_cased_row,
    "hashtags_raw_country": hashtags.hashtags_raw_country,
    "hashtags_whitespace_row": hashtags.hashtags_whitespace_row,
    "hashtag_variants_all": hashtags.hashtag_variants_all,
    "top_hashtags_per_country": hashtags.top_hashtags_per_country,
    "top_mentions": hashtags.top_mentions,
    "top_hashtags_by_authors": hashtags.top_hashtags_by_authors,
    "hashtag_cooccurrence": hashtags.hashtag_cooccurrence,
    "new_hashtags_per_day": hashtags.new_hashtags_per_day,
    "hashtag_daily_trend": hashtags.hashtag_daily_trend,
    "hashtag_trend_comparison": hashtags.hashtag_trend_comparison,
    "user_top_hashtags": hashtags.user_top_hashtags,
    "top_hashtags_per_day": hashtags.top_hashtags_per_day,
    # trends
    "daily_counts": trends.daily_counts,
    "pooled_daily_counts": trends.pooled_daily_counts,
    "volume_trend_by_country": trends.volume_trend_by_country,
    "series_export_reload": trends.series_export_reload,
    "volume_trend_pooled": trends.volume_trend_pooled,
    "trend_comparison": trends.trend_comparison,
    "delivery_trend_revision": trends.delivery_trend_revision,
    "weekly_volume": trends.weekly_volume,
    "active_authors_trend": trends.active_authors_trend,
    # users
    "user_stats": users.user_stats,
    "user_daily_activity": users.user_daily_activity,
    "top_active_users": users.top_active_users,
    "top_follower_growth": users.top_follower_growth,
    "active_and_growing_users": users.active_and_growing_users,
    "activity_growth_correlation": users.activity_growth_correlation,
    "follower_changes": users.follower_changes,
    "reply_conversations": replies.reply_conversations,
    # quality
    "quality_audit": quality.quality_audit,
    "audit_per_day": quality.audit_per_day,
    "shifted_row_sample": quality.shifted_row_sample,
    "place_country_attribution": quality.place_country_attribution,
    "follower_count_parse": quality.follower_count_parse,
    "country_code_numeric_probe": quality.country_code_numeric_probe,
    "value_counts_by_column": quality.value_counts_by_column,
    "language_country_matrix": quality.language_country_matrix,
    "client_app_share": quality.client_app_share,
    "language_top_countries": quality.language_top_countries,
    "language_top_places": quality.language_top_places,
    "late_row_report": quality.late_row_report,
    "audit_by_level": quality.audit_by_level,
    "country_post_samples": quality.country_post_samples,
    # tables
    "csv_table_export": tables.csv_table_export,
    "exact_duplicate_removal": tables.exact_duplicate_removal,
    "tweet_latest_version": tables.tweet_latest_version,
    "row_id_assignment": tables.row_id_assignment,
    "listed_days_load": tables.listed_days_load,
    "posts_typed_load": tables.posts_typed_load,
    "registered_text_functions": tables.registered_text_functions,
    # dump files
    "dump_file_ingest": dumps.dump_file_ingest,
    "dump_file_report": dumps.dump_file_report,
    "dump_header_validation": dumps.dump_header_validation,
    "dump_line_split_read": dumps.dump_line_split_read,
    "tweet_upsert_merge": dumps.tweet_upsert_merge,
    "keyed_merge_rerun": dumps.keyed_merge_rerun,
    "post_timeline": tables.post_timeline,
    "dump_record_quarantine": dumps.dump_record_quarantine,
    "delivery_changes": dumps.delivery_changes,
    # topics
    "content_tokens": topics.content_tokens,
    "vocabulary": topics.vocabulary,
    "vocabulary_size": topics.vocabulary_size,
    "vocabulary_per_country": topics.vocabulary_per_country,
    "term_counts": topics.term_counts,
    "topics_online_sweep": topics.topics_online_sweep,
    "topics_em_sweep": topics.topics_em_sweep,
    "topic_sweep_comparison": topics.topic_sweep_comparison,
    "topic_terms_table": topics.topic_terms_table,
    "topics_by_country": topics.topics_by_country,
    "topic_document_mix": topics.topic_document_mix,
    # approximate
    "approx_distinct_users_per_day": approx.approx_distinct_users_per_day,
    "approx_vocabulary_size": approx.approx_vocabulary_size,
    "approx_top_hashtags": approx.approx_top_hashtags,
    "approx_follower_quantiles": approx.approx_follower_quantiles,
    "approx_hashtag_distinct_per_country": approx.approx_hashtag_distinct_per_country,
}
