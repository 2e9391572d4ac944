SELECT date_key, year(date_key)::INT AS year, month(date_key)::INT AS month, strftime(date_key, '%b') AS month_name,
       quarter(date_key)::INT AS quarter, min(week_no)::INT AS week_no
FROM dates LEFT JOIN lines USING (date_key)
GROUP BY date_key
