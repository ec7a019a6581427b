SELECT
    (rank() OVER (ORDER BY sum(total_amount) DESC NULLS LAST))::INTEGER AS position,
    category, sum(total_amount)::DECIMAL(18, 2) AS revenue, sum(quantity)::BIGINT AS items_sold
FROM sales
GROUP BY category
