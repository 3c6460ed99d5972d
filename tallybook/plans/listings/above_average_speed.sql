SELECT event_id,
       4000 / value AS speed,
       4000 * count(*) OVER () / sum(value) OVER () AS pooled_speed,
       avg(speed) OVER () AS mean_speed,
       speed >= pooled_speed AS reaches_pooled,
       if(speed > pooled_speed, speed, NULL) AS speed_if_above,
       speed > mean_speed AS beats_mean
FROM events
WHERE value > 0 AND isfinite(value)
