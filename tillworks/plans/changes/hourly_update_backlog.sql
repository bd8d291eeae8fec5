WITH changes AS (
    SELECT DISTINCT update_id, date_trunc('hour', changed_at) AS made,
           date_trunc('hour', greatest(changed_at, received_at)) AS arrived
    FROM order_updates WHERE changed_at IS NOT NULL
), hours AS (
    SELECT DISTINCT unnest([made, arrived]) AS hour_start FROM changes
)
SELECT epoch(hour_start)::BIGINT AS hour_epoch, hour_start,
       strftime(hour_start AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%Y-%m-%d %H:%M:%S') AS local_text,
       count(*) FILTER (made = hour_start) AS made_count,
       count(*) FILTER (arrived = hour_start) AS arrived_count,
       count(*) FILTER (arrived > hour_start) AS backlog
FROM hours JOIN changes ON hour_start BETWEEN made AND arrived
GROUP BY hour_start
