SELECT listing_id, description, rating, row_number() OVER (ORDER BY rating DESC NULLS LAST, listing_id) AS place
FROM business_listings
WHERE listing_id & 1 = 1 AND description <> 'boring'
