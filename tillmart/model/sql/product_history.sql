WITH states AS (
    SELECT *, row(manufacturer, department, brand, commodity_desc, sub_commodity_desc, curr_size_of_product) AS state
    FROM product_rows
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_on ORDER BY update_id DESC) = 1
),
changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY changed_on NULLS FIRST)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version, manufacturer, department, brand, commodity_desc,
       sub_commodity_desc, curr_size_of_product, changed_on AS valid_from, lead(changed_on) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY changed_on NULLS FIRST)
