SELECT update_id,
       hour(changed_at)::INTEGER AS utc_hour,
       minute(changed_at)::INTEGER AS utc_minute,
       second(changed_at)::INTEGER AS utc_second,
       epoch(date_trunc('second', changed_at))::BIGINT AS epoch_seconds,
       strftime(changed_at, '%Y-%m-%d %H:%M:%S') AS utc_text,
       changed_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS new_york_time,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
             AND order_date NOT LIKE '0000%'
            THEN TRY_CAST(order_date AS TIMESTAMP) END AS placed_at
FROM order_updates
