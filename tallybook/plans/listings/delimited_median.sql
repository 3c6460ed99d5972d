WITH pieces AS (
    SELECT unnest(string_split(weekly_visits, ',')) AS piece FROM business_listings WHERE weekly_visits <> ''
), parsed AS (
    SELECT CASE WHEN regexp_full_match(piece, ' *-?[0-9]+(\.[0-9]+)? *') THEN piece::DECIMAL(38, 10) END AS number
    FROM pieces
)
SELECT count(number) AS numbers,
       count(*) - count(number) AS skipped,
       median(number)::DOUBLE AS median,
       round(median(number))::DOUBLE AS median_rounded
FROM parsed
