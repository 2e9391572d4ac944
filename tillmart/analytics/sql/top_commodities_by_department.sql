WITH commodities AS (
    SELECT department, commodity_desc, sum(sales_value)::DECIMAL(22, 2) AS revenue
    FROM lines JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT own.department, own.commodity_desc, own.revenue, (1 + count(*) FILTER (peer.revenue > own.revenue))::INT AS rank
FROM commodities own JOIN commodities peer ON own.department IS NOT DISTINCT FROM peer.department
GROUP BY 1, 2, 3
HAVING rank <= 5
ORDER BY sum(peer.revenue) DESC, rank, own.department NULLS LAST, own.commodity_desc NULLS LAST
LIMIT 30
