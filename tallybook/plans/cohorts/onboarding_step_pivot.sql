SELECT active_month AS event_month,
       count(*) FILTER (event = 'registration') AS registration,
       count(*) FILTER (event = 'email-verification') AS email_verification,
       count(*) FILTER (event = 'profile-completion') AS profile_completion,
       count(*) FILTER (event = 'setup-completion') AS setup_completion,
       count(*) FILTER (event = 'trial-start') AS trial_start,
       count(*) FILTER (event = 'first-payment') AS first_payment
FROM {{dated_activity}}
GROUP BY active_month
