SELECT listing_id, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS category, review_count
FROM (SELECT *, string_split(categories, ';') AS pieces FROM business_listings WHERE categories <> '')
