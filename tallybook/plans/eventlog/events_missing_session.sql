SELECT event_date, event_timestamp, event_name, user_pseudo_id, if(len(entries) > 0, 'no_int_value', 'no_key') AS cause
FROM (SELECT *, [p FOR p IN event_params IF p.key = 'ga_session_id'] AS entries FROM web_events)
WHERE entries[1].value.int_value IS NULL
