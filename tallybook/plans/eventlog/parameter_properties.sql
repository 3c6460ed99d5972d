-- The slots that each key of the web events' parameter lists fills.
WITH entries AS (
    SELECT row_id, event_name, unnest(event_params) AS entry
    FROM (SELECT *, row_number() OVER () AS row_id FROM web_events)
), slots AS (
    SELECT row_id, event_name, entry.key AS path,
           concat_ws(' ', CASE WHEN entry.value.string_value IS NOT NULL THEN 'string_value' END,
                          CASE WHEN entry.value.int_value IS NOT NULL THEN 'int_value' END,
                          CASE WHEN entry.value.float_value IS NOT NULL THEN 'float_value' END) AS filled
    FROM entries WHERE entry IS NOT NULL
)
SELECT event_name, path, value_type, count(*) AS occurrences, count(DISTINCT row_id) AS event_count
FROM (SELECT *, unnest(string_split(coalesce(nullif(filled, ''), 'null'), ' ')) AS value_type FROM slots)
GROUP BY ALL
