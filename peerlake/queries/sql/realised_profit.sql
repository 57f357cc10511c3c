SELECT sale.asset, sale.fiat, strftime({{local_date create_time}}, '%Y-%m') AS trade_month,
    count(*) AS sales, sum(sale.matched_amount) AS matched_amount,
    sum(sale.amount - sale.matched_amount) AS unmatched_amount,
    sum(sale.cost) AS cost, sum(sale.proceeds) AS proceeds,
    sum(sale.proceeds - sale.cost) AS profit
FROM ({{costed_sales}}) sale JOIN trade_ledger USING (order_number)
GROUP BY ALL
