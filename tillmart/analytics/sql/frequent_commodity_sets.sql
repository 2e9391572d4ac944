WITH RECURSIVE contents AS (
    SELECT DISTINCT basket_id, commodity_desc
    FROM basket_products JOIN products USING (product_id)
    WHERE commodity_desc <> 'UNKNOWN'
),
-- Each frequent set with every basket that holds it, grown by one commodity at a time.
occurrences (basket_id, commodities, all_baskets) AS (
    SELECT basket_id, [commodity_desc], count(DISTINCT basket_id) OVER () FROM contents
    UNION ALL
    SELECT basket_id, list_append(commodities, commodity_desc), all_baskets
    FROM occurrences JOIN contents USING (basket_id)
    WHERE commodity_desc > commodities[-1] AND len(commodities) < 4
    QUALIFY 100 * count(*) OVER (PARTITION BY commodities, commodity_desc) >= greatest(200, all_baskets)
)
SELECT commodities, len(commodities)::INT AS set_size, count(*) AS baskets, count(*) / all_baskets AS support
FROM occurrences
WHERE len(commodities) > 1
GROUP BY commodities, all_baskets
