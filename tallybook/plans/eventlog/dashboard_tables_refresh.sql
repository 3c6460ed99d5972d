SELECT 'funnel_item_flags' AS report, count(*) AS row_count FROM {{funnel_item_flags}}
UNION ALL SELECT 'buyers_by_channel', count(*) FROM {{buyers_by_channel}}
UNION ALL SELECT 'time_to_first_purchase', count(*) FROM {{time_to_first_purchase}}
UNION ALL SELECT 'weekly_cohort_index', count(*) FROM {{weekly_cohort_index}}
