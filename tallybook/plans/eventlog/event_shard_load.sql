SELECT shard AS shard_date,
       count(*) AS row_count,
       count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (event_day < shard) AS late_rows,
       sum(item_count)::BIGINT AS item_rows
FROM {{flat_events}}
GROUP BY shard
