-- Walks are followed step by step for as long as their chance is not negligible.
WITH RECURSIVE moves AS (
    SELECT order_status, next_status, count(*) AS moves,
        sum(moves) OVER (PARTITION BY order_status)::BIGINT AS moves_out
    FROM ({{spells}})
    WHERE next_status IS NOT NULL
        AND order_status NOT IN ('COMPLETED', 'CANCELLED', 'CANCELLED_BY_SYSTEM', 'DELETED')
    GROUP BY order_status, next_status
),
walks AS (
    SELECT DISTINCT order_status, moves_out, order_status AS reached,
        1::DOUBLE AS chance, 0 AS steps
    FROM moves
    UNION ALL
    SELECT walk.order_status, walk.moves_out, step.next_status,
        sum(walk.chance * step.moves / step.moves_out), walk.steps + 1
    FROM walks walk JOIN moves step ON step.order_status = walk.reached
    WHERE walk.chance > 1e-18 AND walk.steps < 1000
    GROUP BY ALL
)
SELECT order_status, moves_out,
    sum(if(reached = 'COMPLETED', chance, 0)) AS p_completed,
    sum(if(reached IN ('CANCELLED', 'CANCELLED_BY_SYSTEM'), chance, 0)) AS p_cancelled
FROM walks
GROUP BY ALL
