SELECT *
FROM {{revenue_ledger_refresh}}
LEFT JOIN (
    SELECT DISTINCT ON (user_id) * FROM game_paid_users ORDER BY language, has_older_device_model, age
) USING (user_id)
