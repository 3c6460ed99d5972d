WITH placements AS (
    SELECT platform, ad_date, campaign_name, adset_name, count(*) AS ad_rows, coalesce(sum(spend), 0)::BIGINT AS spend
    FROM (
        SELECT 'search' AS platform, ad_date, campaign_name, adset_name, spend FROM search_ads_daily
        UNION ALL
        SELECT 'social', ad_date, campaign_name, adset_name, spend
        FROM social_ads_daily LEFT JOIN social_campaigns USING (campaign_id) LEFT JOIN social_adsets USING (adset_id)
    )
    GROUP BY ALL
), not_different AS (
    SELECT own.*, other.platform AS rival,
           own.ad_date = other.ad_date AND own.campaign_name = other.campaign_name
               AND own.adset_name = other.adset_name AS is_equal
    FROM placements AS own LEFT JOIN placements AS other
      ON own.platform <> other.platform
     AND (own.ad_date = other.ad_date AND own.campaign_name = other.campaign_name
          AND own.adset_name = other.adset_name) IS NOT FALSE
)
SELECT platform, ad_date, campaign_name, adset_name, ad_rows, spend,
       CASE WHEN count(rival) = 0 THEN true WHEN bool_or(is_equal) THEN false END AS exclusive
FROM not_different
GROUP BY ALL
