SELECT sum(sales_value)::DECIMAL(22, 2) AS revenue, -sum(coupon_disc)::DECIMAL(22, 2) AS coupon_discount,
       -sum(coupon_match_disc)::DECIMAL(22, 2) AS match_discount, coupon_discount / nullif(revenue, 0) AS coupon_share,
       (coupon_discount + match_discount) / nullif(revenue, 0) AS share_with_match
FROM lines
