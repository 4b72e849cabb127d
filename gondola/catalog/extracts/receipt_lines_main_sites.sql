-- Receipt lines of the two largest sites with their header, every line as stored.
SELECT l.receipt_id, l.line_no, l.line_received_at, l.site_id, r.order_code, r.received_at,
       l.article_code, l.received_qty, l.free_qty, l.received_weight, l.net_price, l.price_factor
FROM receipt_line l
JOIN receipt r ON r.receipt_id = l.receipt_id
WHERE l.site_id IN (1172, 780)
