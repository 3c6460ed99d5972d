WITH both_platforms AS (
    SELECT * FROM social_ads_daily JOIN social_adsets USING (adset_id) JOIN social_campaigns USING (campaign_id)
    UNION ALL BY NAME
    SELECT * FROM search_ads_daily
), ads AS (
    SELECT DISTINCT ad_date, adset_name, campaign_name,
           lower(nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '')) AS written_tag,
           coalesce(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0)
    FROM both_platforms
), sums AS (
    SELECT ad_date, campaign_name, nullif(written_tag, 'nan') AS tag,
           sum(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']))::BIGINT
    FROM ads
    GROUP BY ad_date, campaign_name, tag
)
SELECT *,
       100 * clicks / nullif(impressions, 0) AS ctr,
       spend / nullif(clicks, 0) AS cpc,
       1000 * spend / nullif(impressions, 0) AS cpm,
       clicks / nullif(spend, 0) AS clicks_per_spend,
       impressions / nullif(spend, 0) AS impressions_per_spend,
       (value - spend) / nullif(spend, 0) AS romi
FROM sums
