FROM (
    SELECT count(*) AS total_rows, count(DISTINCT row(coupon_upc, product_id, campaign)) AS distinct_rows,
           total_rows - distinct_rows AS duplicate_rows
    FROM coupon
)
POSITIONAL JOIN (
    SELECT count(*) AS positive_rows, max(retail_disc) AS max_retail_disc
    FROM till_numbers
    WHERE retail_disc > 0 AND isfinite(retail_disc)
)
POSITIONAL JOIN (
    SELECT count(*) FILTER (department SIMILAR TO ' *') AS blank_department,
           count(*) FILTER (commodity_desc SIMILAR TO ' *') AS blank_commodity,
           count(*) FILTER (sub_commodity_desc SIMILAR TO ' *') AS blank_sub_commodity,
           count(*) FILTER (curr_size_of_product SIMILAR TO ' *') AS blank_size
    FROM product
)
