SELECT c.card_provider, count(*) AS order_lines, CAST(round(sum(p.revenue), 2) AS DECIMAL(38,2)) AS total_sales
FROM priced_orders p JOIN dim_cards c ON p.card_number = c.card_number GROUP BY c.card_provider
