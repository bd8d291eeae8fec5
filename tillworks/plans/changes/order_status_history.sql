WITH moments AS (
    FROM order_updates WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY update_id DESC) = 1
), starts AS (
    FROM moments
    QUALIFY [order_status] IS DISTINCT FROM lag([order_status]) OVER (PARTITION BY order_id ORDER BY changed_at)
)
SELECT order_id, row_number() OVER in_time AS period_no, order_status, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to, update_id AS first_update_id
FROM starts
WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at)
