-- Supplier numbers held by more than one vendor.
SELECT vendor_code, COUNT(*) AS vendor_count, array_sort(collect_list(vendor_id)) AS vendor_ids_list
FROM vendor_master
GROUP BY vendor_code
HAVING COUNT(*) > 1
