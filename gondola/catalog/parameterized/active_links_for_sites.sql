-- Active links at midnight of :as_of for each site of :site_ids.
SELECT site_id,
       COUNT(*) AS link_count,
       MIN(valid_from) AS first_valid_from,
       MAX(valid_to) AS last_valid_to
FROM site_link
WHERE site_id IN (:site_ids)
  AND CAST(CAST(:as_of AS DATE) AS TIMESTAMP_NTZ) BETWEEN valid_from AND valid_to
GROUP BY site_id
