SELECT
    (rank() OVER (ORDER BY sum(total_spent) DESC NULLS LAST))::INTEGER AS position,
    segment, count(*) AS customers, sum(total_spent)::DECIMAL(18, 2) AS revenue
FROM customer_mart
GROUP BY segment
