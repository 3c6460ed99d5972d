SELECT campaign_id,
       campaign_name,
       count(adset_name) AS name_count,
       string_agg(adset_name, ';' ORDER BY adset_name) AS adset_names
FROM social_campaigns
LEFT JOIN (
    SELECT DISTINCT campaign_id, adset_name FROM social_ads_daily JOIN social_adsets USING (adset_id)
) USING (campaign_id)
GROUP BY campaign_id, campaign_name
