WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event_day, user_pseudo_id ORDER BY event_ts, event_name) AS entry_no
    FROM {{flat_events}}
    WHERE user_pseudo_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_day,
       user_pseudo_id,
       (entry_no - 1) // 100 + 1 AS page,
       count(*) AS event_count,
       list({'entry_no': entry_no, 'event_ts': event_ts, 'event_name': event_name} ORDER BY entry_no) AS event_list
FROM numbered
GROUP BY ALL
