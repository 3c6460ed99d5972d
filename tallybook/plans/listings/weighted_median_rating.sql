SELECT count(*) AS total_weight,
       median(hundredths) / 100 AS median,
       round(median(hundredths) / 10) / 10 AS median_rounded
FROM (
    SELECT (rating::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT AS hundredths, unnest(range(review_count))
    FROM business_listings
    WHERE rating IS NOT NULL
)
