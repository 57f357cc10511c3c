-- The earlier orders after the landed rows $1 are merged in, each with its action.
WITH stored AS ({{earlier_orders}}),
incoming AS ({{orders $1}}),
actions AS (
    SELECT order_number, CASE
        WHEN stored.status_priority IS NULL THEN 'inserted'
        WHEN incoming.status_priority IS NULL THEN 'untouched'
        WHEN incoming.status_priority > stored.status_priority THEN 'updated'
        ELSE 'kept'
    END AS action
    FROM stored FULL JOIN incoming USING (order_number)
)
FROM incoming JOIN actions USING (order_number) WHERE action IN ('inserted', 'updated')
UNION ALL
FROM stored JOIN actions USING (order_number) WHERE action IN ('untouched', 'kept')
