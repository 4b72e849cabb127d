-- Links of the hypermarket site active at midnight of the run day.
SELECT site_id,
       COUNT(*) AS link_count,
       MIN(valid_from) AS first_valid_from,
       MAX(valid_to) AS last_valid_to
FROM site_link
WHERE site_id = 1172
  AND CAST(CAST(sysdate AS DATE) AS TIMESTAMP_NTZ) BETWEEN valid_from AND valid_to
GROUP BY site_id
