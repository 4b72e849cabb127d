-- Stock movements whose logistic unit is unknown to the catalogue.
SELECT m.*
FROM stock_movement m
LEFT ANTI JOIN article_unit u ON u.unit_id = m.unit_id
