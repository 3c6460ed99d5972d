SELECT url_parameters,
       lower(url_parameters[49:]) AS by_position,
       lower(nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '')) AS by_pattern,
       by_position IS NOT DISTINCT FROM by_pattern AS agree
FROM social_ads_daily
