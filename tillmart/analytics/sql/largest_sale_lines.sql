SELECT date_key, department, commodity_desc, store_id, income_desc, quantity, sales_value
FROM lines JOIN products USING (product_id) JOIN households USING (household_key)
ORDER BY sales_value DESC, date_key, department NULLS LAST, commodity_desc NULLS LAST, store_id, income_desc, quantity
LIMIT 30
