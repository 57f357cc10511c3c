WITH RECURSIVE days AS (
    SELECT asset, fiat, trade_date,
        row_number() OVER (PARTITION BY asset, fiat ORDER BY trade_date) AS day_no,
        sum(if(trade_type = 'BUY', amount, 0)) AS bought,
        sum(if(trade_type = 'SELL', amount, 0)) AS sold,
        sum(if(trade_type = 'BUY', value, 0)) AS paid
    FROM ({{priced_trades}})
    WHERE trade_type IN ('BUY', 'SELL')
    GROUP BY asset, fiat, trade_date
),
stock AS (
    SELECT DISTINCT asset, fiat, 0::BIGINT AS day_no, 0::DECIMAL(38, 8) AS closing_stock,
        0::DECIMAL(38, 8) AS uncovered, NULL::DOUBLE AS average_cost
    FROM days
    UNION ALL
    SELECT asset, fiat, days.day_no, greatest(closing_stock + bought - sold, 0),
        greatest(sold - closing_stock - bought, 0),
        (closing_stock * coalesce(average_cost, 0) + paid) / nullif(closing_stock + bought, 0)
    FROM stock JOIN days USING (asset, fiat)
    WHERE days.day_no = stock.day_no + 1
)
SELECT asset, fiat, trade_date, bought, sold, closing_stock, uncovered, average_cost
FROM days JOIN stock USING (asset, fiat, day_no)
