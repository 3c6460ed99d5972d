SELECT CASE WHEN len(channels) > 0 THEN array_to_string(channels, ' > ') END AS path, count(*) AS buyers
FROM {{visitor_journeys}}
WHERE bought
GROUP BY path
