WITH sizes AS (
    SELECT count(*) FILTER (order_status = 'CLOSED') AS started,
           count(*) FILTER (order_status IN ('CLOSED', 'PENDING')) AS appended,
           count(*) AS everything
    FROM retail_orders
)
SELECT unnest([1, 2, 3, 4, 5]) AS write_no,
       unnest(['error', 'append', 'ignore', 'error', 'overwrite']) AS write_mode,
       unnest(['written', 'written', 'skipped', 'refused', 'written']) AS outcome,
       unnest([started, appended, appended, appended, everything]) AS rows_after
FROM sizes
