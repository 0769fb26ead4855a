SELECT coalesce(split_part(r.categories[1], ' > ', 1), '') AS department_name, action, count(*) AS products,
       sum(coalesce(s.availableQuantity, 0))::BIGINT AS quantity_before,
       sum(coalesce(r.availableQuantity, 0))::BIGINT AS quantity_after
FROM refreshed r LEFT JOIN stored s USING (product_key)
WHERE r.source = 'today'
GROUP BY ALL
