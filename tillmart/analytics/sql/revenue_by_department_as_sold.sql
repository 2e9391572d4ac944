WITH states AS (
    SELECT product_id, department, coalesce(changed_on, DATE '0001-01-01') AS valid_from
    FROM product_rows
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_on ORDER BY update_id DESC) = 1
)
SELECT department, year(date_key)::INT AS year, month(date_key)::INT AS month, count(*) AS lines,
       sum(sales_value)::DECIMAL(22, 2) AS revenue
FROM lines ASOF JOIN states ON lines.product_id = states.product_id AND date_key >= valid_from
GROUP BY ALL
