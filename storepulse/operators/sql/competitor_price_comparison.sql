-- Every observation of a known product next to our price.
SELECT c.competitor_price_id, c.product_id, p.sku, p.product_name, p.category,
       p.unit_price AS our_price, c.competitor_name, c.competitor_price,
       CAST(p.unit_price - c.competitor_price AS DECIMAL(38,2)) AS price_difference,
       CASE WHEN p.unit_price < c.competitor_price THEN 'we_are_cheaper'
            WHEN p.unit_price > c.competitor_price THEN 'competitor_is_cheaper'
            WHEN p.unit_price = c.competitor_price THEN 'same_price' END AS price_position,
       c.checked_at
FROM competitor_prices c JOIN products p USING (product_id)
