SELECT sum(sales_value)::DECIMAL(22, 2) AS revenue, count(DISTINCT basket_id) AS baskets, sum(quantity)::BIGINT AS units,
       revenue / baskets AS average_basket
FROM lines
