SELECT own.listing_id, row_number() OVER (ORDER BY own.listing_id) AS row_no, own.rating, rated.rating AS filled_rating
FROM business_listings AS own
ASOF LEFT JOIN (SELECT * FROM business_listings WHERE rating IS NOT NULL) AS rated ON own.listing_id <= rated.listing_id
