-- Splitting a spelling by a pattern gives the stretches between its matches, and so the place of each match.
WITH letters(event_name, letter, tie) AS (
    VALUES ('view_item', 'V', 1), ('add_to_cart', 'C', 2), ('begin_checkout', 'B', 3), ('add_shipping_info', 'S', 4),
           ('add_payment_info', 'Y', 5), ('purchase', 'P', 6)
), patterns(pattern, expression) AS (
    VALUES ('full_path', 'V+C[VC]*B+S+Y+P'), ('back_to_browsing', 'C+V+'), ('left_checkout', 'B[BSY]*$')
), sessions AS (
    SELECT user_pseudo_id, session_id, string_agg(letter, '' ORDER BY event_ts, tie) AS spelling,
           list(event_ts ORDER BY event_ts) AS times
    FROM {{flat_events}} JOIN letters USING (event_name)
    WHERE session_key IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
), searched AS (
    SELECT *, regexp_extract_all(spelling, expression) AS found, regexp_split_to_array(spelling, expression) AS skipped
    FROM sessions, patterns
)
SELECT user_pseudo_id, session_id, pattern,
       n::INT AS match_no,
       1 + len(array_to_string(skipped[:n] || found[:n - 1], '')) AS start_pos,
       len(found[n]) AS event_count,
       times[start_pos] AS start_ts,
       times[start_pos + event_count - 1] AS end_ts
FROM (SELECT *, generate_subscripts(found, 1) AS n FROM searched)
