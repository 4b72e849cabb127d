-- Daily sales of every site, sales stored negative and reported positive.
SELECT site_id,
       CAST(moved_at AS DATE) AS sale_day,
       COUNT(*) AS movement_count,
       -SUM(quantity) AS quantity_sold,
       -SUM(gross_amount) AS gross_revenue,
       -SUM(COALESCE(gross_amount, 0) - COALESCE(tax_amount, 0) - COALESCE(cost_amount, 0)) AS net_margin
FROM stock_movement
WHERE movement_type = 150
GROUP BY site_id, CAST(moved_at AS DATE)
