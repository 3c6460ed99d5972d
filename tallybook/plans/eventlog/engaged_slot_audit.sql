SELECT user_pseudo_id,
       session_id,
       count(*) FILTER (engaged.string_value = '1') AS string_ones,
       count(*) FILTER (engaged.int_value = 1) AS int_ones,
       count(*) FILTER (engaged.float_value = 1) AS float_ones
FROM {{flat_events}}
WHERE session_key IS NOT NULL
GROUP BY user_pseudo_id, session_id
