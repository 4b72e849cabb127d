"""SQL statements of what the planning jobs return, over tables of the same names."""

from __future__ import annotations

from gondola import jobs
from gondola.jobs_sql import _DAY, _PURCHASE_VALUE, _REVIEW_DAY, _TREE, _VALID_ON_DAY, _VENDOR_NAME, _ts

_YEAR_START, _YEAR_END = (_ts(x) for x in jobs.CLOSED_YEAR)

FIFO_STOCK_SQL = """
WITH moves AS (SELECT DISTINCT * FROM stock_movement),
placed AS (
  SELECT *, SUM(GREATEST(quantity, 0)) OVER w AS came, SUM(GREATEST(-quantity, 0)) OVER w AS went FROM moves
  WINDOW w AS (PARTITION BY site_id, unit_id ORDER BY moved_at, movement_id)),
lots AS (SELECT site_id, unit_id, came - quantity AS first, came AS last, COALESCE(cost_amount, 0)::DOUBLE / quantity AS price
         FROM placed WHERE quantity > 0),
taken AS (SELECT site_id, unit_id, movement_type, went + quantity AS first, went AS last FROM placed WHERE quantity < 0),
matched AS (
  SELECT l.site_id, l.unit_id, SUM(price * (LEAST(l.last, t.last) - GREATEST(l.first, t.first)))::DOUBLE AS cost,
         SUM(price * (LEAST(l.last, t.last) - GREATEST(l.first, t.first))) FILTER (WHERE movement_type = 150)::DOUBLE AS sold_cost
  FROM lots l JOIN taken t ON l.site_id = t.site_id AND l.unit_id = t.unit_id AND l.first < t.last AND t.first < l.last GROUP BY ALL),
totals AS (
  SELECT site_id, unit_id, SUM(quantity) AS balance, SUM(CASE WHEN quantity > 0 THEN COALESCE(cost_amount, 0) ELSE 0 END)::DOUBLE AS cost,
         SUM(CASE WHEN movement_type = 150 AND quantity < 0 THEN -quantity ELSE 0 END) AS sold FROM moves GROUP BY ALL)
SELECT site_id, unit_id, GREATEST(balance, 0)::DECIMAL(38,3) AS stock_qty,
       CASE WHEN balance > 0 THEN t.cost - COALESCE(m.cost, 0) ELSE 0 END::DOUBLE AS stock_value, sold::DECIMAL(38,3) AS sold_qty,
       COALESCE(m.sold_cost, 0)::DOUBLE AS sold_cost, GREATEST(-balance, 0)::DECIMAL(38,3) AS uncovered_qty
FROM totals t LEFT JOIN matched m USING (site_id, unit_id)
"""

SALES_COST_AS_OF_SQL = """
WITH sales AS (SELECT DISTINCT m.movement_id, m.site_id, m.moved_at, u.article_id
               FROM stock_movement m LEFT JOIN article_unit u USING (unit_id) WHERE movement_type = 150),
prices AS (SELECT article_id, line_received_at, MAX(net_price * price_factor)::DECIMAL(21,7) AS price FROM receipt_line GROUP BY ALL)
SELECT s.movement_id, s.site_id, s.moved_at, s.article_id, p.line_received_at AS priced_at, p.price AS purchase_price
FROM sales s ASOF LEFT JOIN prices p ON s.article_id = p.article_id AND s.moved_at >= p.line_received_at
"""

_MERCHANDISING_TREE = _TREE.replace("hierarchy_link", "merchandising_link").replace("hierarchy_id = 1", "hierarchy_id = 2")


def _ancestors(tree: str) -> str:
    return f"(WITH RECURSIVE {tree.replace(_DAY, _REVIEW_DAY)} SELECT article_id, level, node_id FROM ancestors)"


SALES_ROLLUP_SQL = f"""
WITH product AS {_ancestors(_TREE)}, merchandising AS {_ancestors(_MERCHANDISING_TREE)},
places AS (SELECT 1 AS hierarchy_id, * FROM product UNION ALL SELECT 2, * FROM merchandising),
sales AS (SELECT m.*, u.article_id FROM (SELECT DISTINCT * FROM stock_movement) m LEFT JOIN article_unit u USING (unit_id)
          WHERE movement_type = 150)
SELECT g.hierarchy_id::INT AS hierarchy_id, g.level::INT AS level, p.node_id, CAST(-SUM(quantity) AS DECIMAL(38,3)) AS quantity_sold,
       CAST(-SUM(COALESCE(gross_amount, 0)) AS DECIMAL(38,4)) AS gross_revenue,
       CAST(-SUM(COALESCE(gross_amount, 0) - COALESCE(tax_amount, 0) - COALESCE(cost_amount, 0)) AS DECIMAL(38,4)) AS net_margin,
       COUNT(DISTINCT unit_id)::BIGINT AS distinct_units
FROM sales s CROSS JOIN (SELECT * FROM (VALUES (1), (2)) h(hierarchy_id), range(1, 8) l(level)) g
LEFT JOIN places p ON p.hierarchy_id = g.hierarchy_id AND p.level = g.level AND p.article_id = s.article_id
GROUP BY ALL
"""

EXTRACT_DIFFERENCE_SQL = f"""
WITH lines AS (
  SELECT m.movement_id, m.site_id, m.unit_id, m.moved_at, m.quantity, m.gross_amount, m.loaded_at, a.article_id
  FROM stock_movement m JOIN article_unit u USING (unit_id) JOIN article a USING (article_id)
  WHERE movement_type = 150 AND moved_at >= {_YEAR_START} AND moved_at < {_YEAR_END}),
versions AS (
  SELECT l.*, s.attr_value AS vendor_code, 1 AS old, 0 AS new FROM lines l JOIN article_attribute s USING (article_id)
  WHERE attr_class = 'CNUF' AND {_VALID_ON_DAY.replace(_DAY, f"DATE '{jobs.CLOSED_AT}'")} AND loaded_at < TIMESTAMP '{jobs.CLOSED_AT}'
  UNION ALL
  SELECT l.*, s.attr_value, 0, 1 FROM lines l JOIN article_attribute s USING (article_id)
  WHERE attr_class = 'CNUF' AND {_VALID_ON_DAY.replace(_DAY, _REVIEW_DAY)})
SELECT movement_id, site_id, unit_id, moved_at, quantity, gross_amount, vendor_code, SUM(old)::BIGINT AS old_count, SUM(new)::BIGINT AS new_count,
       CASE WHEN SUM(old) = 0 THEN 'inserted' WHEN SUM(new) = 0 THEN 'deleted' ELSE 'repeated' END AS change
FROM versions GROUP BY movement_id, site_id, unit_id, moved_at, quantity, gross_amount, vendor_code HAVING SUM(old) <> SUM(new)
"""

SIMILAR_VENDORS_SQL = f"""
WITH names AS (SELECT vendor_id, vendor_code, trim(regexp_replace(strip_accents(lower({_VENDOR_NAME})), '\\s+', ' ', 'g')) AS name
               FROM vendor_master)
SELECT a.vendor_id, b.vendor_id AS other_vendor_id, a.vendor_code, b.vendor_code AS other_vendor_code, levenshtein(a.name, b.name)::INT AS distance
FROM names a JOIN names b ON a.vendor_id < b.vendor_id
WHERE a.name <> '' AND b.name <> '' AND abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 2
"""

_VALUED = f"""
valued AS (
  SELECT l.receipt_id, l.line_no, l.line_received_at, r.site_id, r.vendor_id, COALESCE({_PURCHASE_VALUE}, 0) AS value
  FROM (SELECT DISTINCT * FROM receipt_line) l JOIN receipt r ON r.receipt_id = l.receipt_id JOIN vendor_master v ON v.vendor_id = r.vendor_id)
"""

PURCHASE_LEDGER_SQL = f"""
WITH {_VALUED},
entries AS (SELECT DISTINCT receipt_id, line_no, changed_at, (upper(trim(status)) = 'CANCELLED')::INT AS cancelled FROM receipt_line_status),
months AS (SELECT vendor_id, date_trunc('month', line_received_at) AS month FROM valued
           UNION SELECT vendor_id, date_trunc('month', changed_at) FROM valued JOIN entries USING (receipt_id, line_no)),
standing AS (
  SELECT m.vendor_id, m.month, v.value, v.line_received_at, arg_max(e.cancelled, (e.changed_at, e.cancelled)) AS cancelled
  FROM months m JOIN (SELECT *, row_number() OVER () AS n FROM valued) v ON v.vendor_id = m.vendor_id AND v.line_received_at < m.month + INTERVAL 1 MONTH
  LEFT JOIN entries e ON e.receipt_id = v.receipt_id AND e.line_no = v.line_no AND e.changed_at < m.month + INTERVAL 1 MONTH
  GROUP BY m.vendor_id, m.month, v.n, v.value, v.line_received_at),
ledger AS (
  SELECT m.vendor_id, m.month, COALESCE(SUM(value) FILTER (WHERE line_received_at >= m.month), 0) AS received,
         COALESCE(SUM(value) FILTER (WHERE COALESCE(cancelled, 0) = 0), 0) AS closing
  FROM months m LEFT JOIN standing s ON s.vendor_id = m.vendor_id AND s.month = m.month GROUP BY ALL)
SELECT vendor_id, month::DATE AS month, received::DECIMAL(38,10) AS received_value,
       (closing - received - COALESCE(LAG(closing) OVER (PARTITION BY vendor_id ORDER BY month), 0))::DECIMAL(38,10) AS correction_value,
       closing::DECIMAL(38,10) AS closing_value
FROM ledger
"""

UNLINKED_DELIVERIES_SQL = f"""
WITH {_VALUED},
judged AS (SELECT r.*, NOT EXISTS (SELECT 1 FROM site_link s WHERE s.site_id = r.site_id AND s.vendor_id = r.vendor_id
             AND s.valid_from <= date_trunc('day', r.received_at) AND s.valid_to >= date_trunc('day', r.received_at)) AS unlinked,
             (SELECT SUM(value) FROM valued v WHERE v.receipt_id = r.receipt_id) AS value FROM receipt r)
SELECT site_id, vendor_id, COUNT(*)::BIGINT AS receipt_count, COUNT(*) FILTER (WHERE unlinked)::BIGINT AS unlinked_count,
       MIN(received_at) FILTER (WHERE unlinked) AS first_unlinked_at, MAX(received_at) FILTER (WHERE unlinked) AS last_unlinked_at,
       COALESCE(SUM(value) FILTER (WHERE unlinked), 0)::DECIMAL(38,10) AS unlinked_value
FROM judged GROUP BY site_id, vendor_id HAVING COUNT(*) FILTER (WHERE unlinked) > 0
"""
