SELECT date_key, year(date_key)::INT AS year, month(date_key)::INT AS month, strftime(date_key, '%b') AS month_name,
       basket_id, household_key, product_id, store_id, department, commodity_desc, brand, age_desc, income_desc,
       quantity, sales_value
FROM lines JOIN products USING (product_id) JOIN households USING (household_key)
