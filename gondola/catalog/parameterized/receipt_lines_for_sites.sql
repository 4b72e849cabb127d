-- Receipt lines of the listed sites whose header was received in [:start, :end).
SELECT l.*
FROM receipt_line l
JOIN receipt r ON r.receipt_id = l.receipt_id
WHERE l.site_id IN (:site_ids)
  AND r.received_at >= :start AND r.received_at < :end
