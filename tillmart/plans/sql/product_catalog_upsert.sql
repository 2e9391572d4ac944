WITH states AS (
    SELECT *, row(manufacturer, department, brand, commodity_desc, sub_commodity_desc, curr_size_of_product) AS state
    FROM product_rows
)
SELECT latest.* EXCLUDE (update_id, state),
       CASE WHEN original.product_id IS NULL THEN 'inserted'
            WHEN latest.state IS DISTINCT FROM original.state THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM states latest LEFT JOIN states original ON original.product_id = latest.product_id AND original.update_id IS NULL
QUALIFY row_number() OVER (PARTITION BY latest.product_id
                           ORDER BY latest.changed_on DESC NULLS LAST, latest.update_id DESC) = 1
