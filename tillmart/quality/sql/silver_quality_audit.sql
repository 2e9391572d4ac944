FROM (
    SELECT count(*) AS coupon_rows, count(*) - count(DISTINCT row(coupon_upc, product_id, campaign)) AS duplicate_rows
    FROM coupon_links
)
POSITIONAL JOIN (
    SELECT count(*) FILTER (department = 'UNKNOWN') AS unknown_department,
           count(*) FILTER (curr_size_of_product = 'UNKNOWN') AS unknown_size
    FROM products
)
POSITIONAL JOIN (
    SELECT count(*) AS transaction_rows, count(*) FILTER (retail_disc < 0) AS discounted_rows,
           count(*) FILTER (retail_disc > 0) AS positive_rows
    FROM lines
)
