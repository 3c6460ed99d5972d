WITH memberships AS (
    SELECT DISTINCT listing_id, unnest(string_split(categories, ';')) AS category, rating,
           greatest(review_count, 0) AS review_count
    FROM business_listings
), medians AS (
    SELECT category, median(rating) AS median_rating
    FROM (SELECT category, rating, unnest(range(review_count)) FROM memberships)
    GROUP BY category
)
SELECT category, count(*) AS listings, sum(review_count)::BIGINT AS reviews, any_value(median_rating) AS median_rating
FROM memberships LEFT JOIN medians USING (category)
WHERE category <> ''
GROUP BY category
