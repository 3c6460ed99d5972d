WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT ad_date) FROM social_ads_daily WHERE ad_date IS NOT NULL)) AS ad_date
    FROM social_campaigns
)
SELECT campaign_id, ad_date, campaign_name,
       count(ads.campaign_id) AS ad_rows,
       coalesce(sum(spend), 0)::BIGINT AS spend,
       coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM grid LEFT JOIN social_ads_daily AS ads USING (campaign_id, ad_date)
GROUP BY campaign_id, ad_date, campaign_name
