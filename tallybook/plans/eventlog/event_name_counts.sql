SELECT if(grouping(event_name) = 1, 'all', 'name') AS scope,
       event_name,
       count(*) AS event_count,
       count(DISTINCT user_pseudo_id) AS users,
       count(*) FILTER (in_2020) AS events_in_range
FROM {{flat_events}}
GROUP BY ROLLUP (event_name)
