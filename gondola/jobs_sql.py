"""Plain-SQL statements of what the standing jobs return, for independent checks.

Each constant is written in portable SQL (as run by DuckDB over the same
Parquet tables registered as views) with the standing parameters of
:mod:`gondola.jobs` written in as literals.  Tests compare each job's result
with its statement; the statements share no code with the Spark plans.
"""

from __future__ import annotations

from gondola import jobs

_MIDNIGHT = f"TIMESTAMP '{jobs.AS_OF:%Y-%m-%d} 00:00:00'"
_DAY = f"DATE '{jobs.AS_OF:%Y-%m-%d}'"


def _ts(day_first: str) -> str:
    d, m, y = day_first.split("/")
    return f"TIMESTAMP '{int(y):04d}-{int(m):02d}-{int(d):02d} 00:00:00'"


_SALES_START, _SALES_END = (_ts(x) for x in jobs.SALES_PERIOD)
_RECEIPT_START, _RECEIPT_END = (_ts(x) for x in jobs.RECEIPT_PERIOD)
_SITES = ", ".join(str(s) for s in jobs.RECEIPT_SITES)
_VALID_ON_DAY = f"CAST(valid_from AS DATE) <= {_DAY} AND CAST(valid_to AS DATE) >= {_DAY}"

# Supplier name: UTF-8 when valid, else every byte read as one Latin-1 character.
_VENDOR_NAME = (
    "coalesce(try(decode(vendor_name)), array_to_string(list_transform(range(0, octet_length(vendor_name)), "
    "lambda i: chr(('0x' || substr(hex(vendor_name), 2 * i + 1, 2))::INT)), ''))"
)

SITE_LINK_COUNT_SQL = "SELECT site_id, COUNT(*)::BIGINT AS link_count FROM site_link GROUP BY site_id"

SITE_LINK_SPAN_SQL = (
    "SELECT site_id, MIN(valid_from) AS first_valid_from, MAX(valid_to) AS last_valid_to "
    "FROM site_link GROUP BY site_id"
)

SALES_BY_SITE_UNIT_SQL = """
SELECT site_id, unit_id,
       CAST(-SUM(quantity) AS DECIMAL(38,3)) AS quantity_sold,
       CAST(-SUM(gross_amount) AS DECIMAL(38,4)) AS gross_revenue,
       CAST(-SUM(tax_amount) AS DECIMAL(38,4)) AS tax_value,
       CAST(-SUM(cost_amount) AS DECIMAL(38,4)) AS cost_value
FROM stock_movement WHERE movement_type = 150 GROUP BY site_id, unit_id
"""

NET_REVENUE_BY_SITE_SQL = """
SELECT site_id, CAST(-SUM(gross_amount - tax_amount) AS DECIMAL(38,4)) AS net_revenue
FROM stock_movement WHERE movement_type = 150 GROUP BY site_id
"""

NET_MARGIN_BY_SITE_SQL = """
SELECT site_id,
       CAST(-SUM(COALESCE(gross_amount, 0) - COALESCE(tax_amount, 0) - COALESCE(cost_amount, 0))
            AS DECIMAL(38,4)) AS net_margin
FROM stock_movement WHERE movement_type = 150 GROUP BY site_id
"""

DAILY_SALES_SQL = """
SELECT site_id, CAST(moved_at AS DATE) AS sale_day, COUNT(*)::BIGINT AS movement_count,
       CAST(-SUM(quantity) AS DECIMAL(38,3)) AS quantity_sold,
       CAST(-SUM(gross_amount) AS DECIMAL(38,4)) AS gross_revenue,
       CAST(-SUM(COALESCE(gross_amount, 0) - COALESCE(tax_amount, 0) - COALESCE(cost_amount, 0))
            AS DECIMAL(38,4)) AS net_margin
FROM stock_movement WHERE movement_type = 150 GROUP BY site_id, CAST(moved_at AS DATE)
"""

VENDOR_NAMES_DECODED_SQL = f"SELECT vendor_id, {_VENDOR_NAME} AS vendor_name FROM vendor_master"

ATTRIBUTE_DAYS_SQL = """
SELECT article_id, attr_class, CAST(CAST(valid_from AS DATE) AS TIMESTAMP) AS valid_from_day,
       CAST(CAST(valid_to AS DATE) AS TIMESTAMP) AS valid_to_day
FROM article_attribute
"""

MOVEMENT_AMOUNTS_ZEROED_SQL = """
SELECT movement_id, CAST(COALESCE(gross_amount, 0) AS DECIMAL(18,4)) AS gross_amount,
       CAST(COALESCE(tax_amount, 0) AS DECIMAL(18,4)) AS tax_amount,
       CAST(COALESCE(cost_amount, 0) AS DECIMAL(18,4)) AS cost_amount
FROM stock_movement
"""

RECEIVED_AMOUNTS_SQL = """
SELECT receipt_id, line_no,
       CASE WHEN received_qty IS NOT NULL AND received_qty <> 0 THEN received_qty ELSE received_weight END
           AS received_amount,
       CASE WHEN free_qty IS NOT NULL AND free_qty <> 0 THEN free_qty ELSE free_weight END AS free_amount
FROM receipt_line
"""

_PURCHASE_VALUE = """CASE WHEN v.vendor_type IN (1, 3) THEN CAST(
           ((CASE WHEN l.received_qty IS NOT NULL AND l.received_qty <> 0 THEN l.received_qty ELSE l.received_weight END)
          - (CASE WHEN l.free_qty IS NOT NULL AND l.free_qty <> 0 THEN l.free_qty ELSE l.free_weight END))
           * l.net_price * l.price_factor AS DECIMAL(35,10)) END"""

PURCHASE_VALUE_BY_LINE_SQL = f"""
SELECT l.receipt_id, l.line_no, v.vendor_type, {_PURCHASE_VALUE} AS purchase_value
FROM receipt_line l JOIN receipt r ON r.receipt_id = l.receipt_id JOIN vendor_master v ON v.vendor_id = r.vendor_id
"""

PRICE_EXTENSIONS_SQL = """
SELECT receipt_id, line_no,
       CAST(cost_price * price_factor AS DECIMAL(21,7)) AS cost_value,
       CAST(gross_price * price_factor AS DECIMAL(21,7)) AS gross_value,
       CAST(net_price * price_factor AS DECIMAL(21,7)) AS net_value,
       CAST(gross_price - net_price AS DECIMAL(15,4)) AS discount
FROM receipt_line
"""

LINKS_VALID_AT_MIDNIGHT_SQL = f"SELECT * FROM site_link WHERE valid_from <= {_MIDNIGHT} AND valid_to >= {_MIDNIGHT}"

ATTRIBUTES_VALID_ON_DAY_SQL = f"SELECT * FROM article_attribute WHERE {_VALID_ON_DAY}"

MOVEMENTS_OF_PERIOD_SQL = f"SELECT * FROM stock_movement WHERE moved_at >= {_SALES_START} AND moved_at < {_SALES_END}"

RECEIPT_LINES_OF_SITES_SQL = f"SELECT * FROM receipt_line WHERE site_id IN ({_SITES})"

UNKNOWN_SUPPLIER_ATTRIBUTES_SQL = """
SELECT * FROM article_attribute WHERE attr_class = 'CNUF' AND attr_value = 'UNKNOWN'
"""

SALES_WITH_SUPPLIER_ROWS_SQL = """
SELECT m.movement_id, m.site_id, m.unit_id, m.moved_at, m.quantity, m.gross_amount,
       a.article_id, a.article_code, t.attr_value, t.valid_from, t.valid_to
FROM stock_movement m
JOIN article_unit u ON u.unit_id = m.unit_id
JOIN article a ON a.article_id = u.article_id
JOIN article_attribute t ON t.article_id = a.article_id AND t.attr_class = 'CNUF'
WHERE m.movement_type = 150
"""

ARTICLE_SUPPLIER_ON_DAY_SQL = f"""
SELECT a.article_id, a.article_code, t.attr_value, t.valid_from
FROM article a JOIN article_attribute t ON t.article_id = a.article_id
WHERE t.attr_class = 'CNUF' AND CAST(t.valid_from AS DATE) <= {_DAY} AND CAST(t.valid_to AS DATE) >= {_DAY}
"""

ORDERED_QTY_PER_LINE_SQL = """
SELECT l.receipt_id, l.line_no, l.article_id, r.order_id,
       (SELECT CAST(SUM(o.ordered_qty) AS DECIMAL(22,3)) FROM order_line o
        WHERE o.order_id = r.order_id AND o.article_id = l.article_id) AS ordered_qty
FROM receipt_line l JOIN receipt r ON r.receipt_id = l.receipt_id
"""

RECEIPT_LINE_HEADERS_SQL = """
SELECT l.receipt_id, l.line_received_at, l.site_id, r.order_code, r.ordered_at, r.due_at, l.article_code
FROM receipt_line l JOIN receipt r ON r.receipt_id = l.receipt_id
"""

_ACTIVE_LINKS = f"""
SELECT site_id, COUNT(*)::BIGINT AS link_count, MIN(valid_from) AS first_valid_from, MAX(valid_to) AS last_valid_to
FROM site_link WHERE valid_from <= {_MIDNIGHT} AND valid_to >= {_MIDNIGHT} {{extra}} GROUP BY site_id
"""
HYPERMARKET_ACTIVE_LINKS_SQL = _ACTIVE_LINKS.format(extra=f"AND site_id = {jobs.HYPERMARKET_SITE}")
ACTIVE_LINKS_PER_SITE_SQL = _ACTIVE_LINKS.format(extra="")
ACTIVE_LINKS_LISTED_SITES_SQL = _ACTIVE_LINKS.format(extra=f"AND site_id IN ({jobs.HYPERMARKET_SITE}, 780, 1937)")

DISTINCT_MOVEMENTS_SQL = "SELECT DISTINCT * FROM stock_movement"

LATE_MOVEMENTS_SQL = """
SELECT site_id, CAST(date_trunc('month', moved_at) AS DATE) AS month, COUNT(*)::BIGINT AS movement_count,
       COUNT(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(moved_at)) / 86400000000.0 > 1)::BIGINT AS late_count,
       MAX((epoch_us(loaded_at) - epoch_us(moved_at)) / 86400000000.0)::DOUBLE AS max_delay_days
FROM stock_movement GROUP BY site_id, CAST(date_trunc('month', moved_at) AS DATE)
"""

SUPPLIER_ASSIGNMENT_ISSUES_SQL = f"""
SELECT a.article_id, a.article_code, COUNT(t.article_id)::BIGINT AS valid_count,
       COUNT(DISTINCT t.attr_value)::BIGINT AS distinct_values,
       CASE WHEN COUNT(t.article_id) = 0 THEN 'none' ELSE 'multiple' END AS issue
FROM article a LEFT JOIN article_attribute t
  ON t.article_id = a.article_id AND t.attr_class = 'CNUF'
 AND CAST(t.valid_from AS DATE) <= {_DAY} AND CAST(t.valid_to AS DATE) >= {_DAY}
GROUP BY a.article_id, a.article_code HAVING COUNT(t.article_id) <> 1
"""

UNRESOLVED_REFERENCES_SQL = """
SELECT 'movement_without_unit' AS check_name, COUNT(*)::BIGINT AS row_count, COUNT(DISTINCT unit_id)::BIGINT AS distinct_keys
FROM stock_movement WHERE unit_id NOT IN (SELECT unit_id FROM article_unit)
UNION ALL
SELECT 'unit_without_article', COUNT(*), COUNT(DISTINCT article_id)
FROM article_unit WHERE article_id NOT IN (SELECT article_id FROM article)
UNION ALL
SELECT 'line_without_receipt', COUNT(*), COUNT(DISTINCT receipt_id)
FROM receipt_line WHERE receipt_id NOT IN (SELECT receipt_id FROM receipt)
UNION ALL
SELECT 'receipt_without_vendor', COUNT(*), COUNT(DISTINCT vendor_id)
FROM receipt WHERE vendor_id NOT IN (SELECT vendor_id FROM vendor_master)
"""

LABEL_COVERAGE_SQL = """
WITH objects AS (
  SELECT article_id AS object_id, 'article' AS object_kind FROM article
  UNION SELECT child_id, 'node' FROM hierarchy_link WHERE child_level < 8),
langs AS (SELECT * FROM (VALUES ('FR'), ('EN')) v(lang)),
per_object AS (
  SELECT lang, object_id, COUNT(*) AS n,
         MAX(CASE WHEN regexp_matches(label, '^\\s|\\s$') THEN 1 ELSE 0 END) AS padded
  FROM object_label GROUP BY lang, object_id)
SELECT l.lang, o.object_kind, COUNT(*)::BIGINT AS object_count,
       COUNT(*) FILTER (WHERE p.n IS NULL)::BIGINT AS missing_count,
       COUNT(*) FILTER (WHERE p.padded = 1)::BIGINT AS padded_count,
       COUNT(*) FILTER (WHERE p.n > 1)::BIGINT AS repeated_count
FROM objects o CROSS JOIN langs l LEFT JOIN per_object p ON p.lang = l.lang AND p.object_id = o.object_id
GROUP BY l.lang, o.object_kind
"""

BARCODE_CONFLICTS_SQL = f"""
SELECT b.barcode, COUNT(DISTINCT b.unit_id)::BIGINT AS unit_count, COUNT(DISTINCT u.article_id)::BIGINT AS article_count
FROM (SELECT DISTINCT barcode, unit_id FROM barcode WHERE {_VALID_ON_DAY}) b
LEFT JOIN article_unit u ON u.unit_id = b.unit_id
GROUP BY b.barcode HAVING COUNT(DISTINCT b.unit_id) >= 2
"""

VENDOR_CODE_CONFLICTS_SQL = """
SELECT vendor_code, COUNT(*)::BIGINT AS vendor_count, list(vendor_id ORDER BY vendor_id) AS vendor_ids
FROM vendor_master GROUP BY vendor_code HAVING COUNT(*) >= 2
"""

ORDER_FILL_RATE_SQL = """
WITH o AS (SELECT order_id, article_id, CAST(SUM(ordered_qty) AS DECIMAL(22,3)) AS ordered_qty
           FROM order_line GROUP BY order_id, article_id),
r AS (SELECT h.order_id, l.article_id,
             CAST(SUM(COALESCE(l.received_qty, 0) - COALESCE(l.free_qty, 0)) AS DECIMAL(23,3)) AS received_qty,
             COUNT(DISTINCT l.receipt_id)::BIGINT AS receipt_count
      FROM receipt_line l JOIN receipt h ON h.receipt_id = l.receipt_id GROUP BY h.order_id, l.article_id)
SELECT COALESCE(o.order_id, r.order_id) AS order_id, COALESCE(o.article_id, r.article_id) AS article_id,
       o.ordered_qty, r.received_qty, COALESCE(r.receipt_count, 0)::BIGINT AS receipt_count
FROM o FULL OUTER JOIN r ON o.order_id = r.order_id AND o.article_id = r.article_id
"""

VENDOR_MONTHLY_PURCHASES_SQL = f"""
SELECT v.vendor_id, CAST(date_trunc('month', r.received_at) AS DATE) AS month, MIN(v.vendor_code) AS vendor_code,
       COUNT(DISTINCT l.receipt_id)::BIGINT AS receipt_count, COUNT(*)::BIGINT AS line_count,
       CAST(SUM({_PURCHASE_VALUE}) AS DECIMAL(38,10)) AS purchase_value
FROM receipt_line l JOIN receipt r ON r.receipt_id = l.receipt_id JOIN vendor_master v ON v.vendor_id = r.vendor_id
GROUP BY v.vendor_id, CAST(date_trunc('month', r.received_at) AS DATE)
"""

RECEIPT_LEAD_TIME_SQL = """
SELECT v.vendor_id, v.vendor_code, COUNT(*)::BIGINT AS receipt_count, COUNT(r.due_at)::BIGINT AS dated_count,
       COUNT(*) FILTER (WHERE CAST(r.received_at AS DATE) - CAST(r.due_at AS DATE) > 0)::BIGINT AS late_count,
       AVG(CAST(r.received_at AS DATE) - CAST(r.due_at AS DATE))::DOUBLE AS avg_delay_days
FROM receipt r JOIN vendor_master v ON v.vendor_id = r.vendor_id GROUP BY v.vendor_id, v.vendor_code
"""

# Chosen link per child on the run day and the upward walk from every child.
_TREE = f"""
links AS (
  SELECT child_id, child_level, parent_id FROM (
    SELECT child_id, child_level, parent_id,
           row_number() OVER (PARTITION BY child_id ORDER BY valid_from DESC, parent_id ASC NULLS LAST) AS rn
    FROM hierarchy_link WHERE hierarchy_id = 1 AND {_VALID_ON_DAY}) WHERE rn = 1),
walk(descendant_id, ancestor_id, distance) AS (
  SELECT child_id, parent_id, 1 FROM links WHERE parent_id IS NOT NULL
  UNION ALL
  SELECT w.descendant_id, l.parent_id, w.distance + 1 FROM walk w JOIN links l ON l.child_id = w.ancestor_id
  WHERE l.parent_id IS NOT NULL AND w.distance < 64),
closure AS (SELECT descendant_id, ancestor_id, MIN(distance) AS distance FROM walk GROUP BY ALL),
ancestors AS (
  SELECT article_id, level, node_id FROM (
    SELECT c.descendant_id AS article_id, n.child_level AS level, c.ancestor_id AS node_id,
           row_number() OVER (PARTITION BY c.descendant_id, n.child_level ORDER BY c.distance, c.ancestor_id) AS rn
    FROM closure c JOIN links a ON a.child_id = c.descendant_id AND a.child_level = 8
    JOIN links n ON n.child_id = c.ancestor_id WHERE n.child_level BETWEEN 2 AND 7) WHERE rn = 1),
codes AS (
  SELECT child_id AS node_id, child_code AS node_code FROM (
    SELECT child_id, child_code, row_number() OVER (PARTITION BY child_id ORDER BY valid_from DESC, child_code) AS rn
    FROM hierarchy_link WHERE hierarchy_id = 1) WHERE rn = 1),
fr AS (SELECT object_id, MIN(label) AS label FROM object_label WHERE lang = 'FR' GROUP BY object_id),
flat AS (
  SELECT a.article_id,
  {", ".join(f"MAX(CASE WHEN a.level = {n} THEN c.node_code END) AS level{n}_code, MAX(CASE WHEN a.level = {n} THEN f.label END) AS level{n}_label" for n in range(2, 8))}
  FROM ancestors a LEFT JOIN codes c ON c.node_id = a.node_id LEFT JOIN fr f ON f.object_id = a.node_id
  GROUP BY a.article_id)
"""

ANCESTOR_AT_LEVEL_SQL = f"WITH RECURSIVE {_TREE} SELECT article_id, level::INT AS level, node_id FROM ancestors"

TREE_CLOSURE_SQL = f"WITH RECURSIVE {_TREE} SELECT descendant_id, ancestor_id, distance::INT AS distance FROM closure"

NODE_CODES_SQL = f"""WITH RECURSIVE {_TREE}
SELECT n.node_id, c.node_code FROM (SELECT DISTINCT node_id FROM ancestors) n LEFT JOIN codes c ON c.node_id = n.node_id"""

LEVEL_MISMATCH_SQL = f"""WITH RECURSIVE {_TREE},
roots AS (SELECT child_id FROM links WHERE parent_id IS NULL),
depth AS (SELECT c.descendant_id, MIN(c.distance) AS d FROM closure c JOIN roots r ON r.child_id = c.ancestor_id GROUP BY c.descendant_id)
SELECT l.child_id, l.child_level::INT AS child_level,
       (CASE WHEN l.parent_id IS NULL THEN 1 ELSE d.d + 1 END)::INT AS depth
FROM links l LEFT JOIN depth d ON d.descendant_id = l.child_id
WHERE (CASE WHEN l.parent_id IS NULL THEN 1 ELSE d.d + 1 END) IS DISTINCT FROM l.child_level
"""

ARTICLE_LEVELS_SQL = f"""WITH RECURSIVE {_TREE}
SELECT a.article_id, {", ".join(f"f.level{n}_code, f.level{n}_label" for n in range(2, 8))}
FROM (SELECT DISTINCT article_id FROM article) a LEFT JOIN flat f ON f.article_id = a.article_id
"""

FRENCH_LABELS_SQL = """
SELECT i.object_id, l.label FROM (SELECT article_id AS object_id FROM article UNION SELECT object_id FROM object_label) i
LEFT JOIN (SELECT object_id, MIN(label) AS label FROM object_label WHERE lang = 'FR' GROUP BY object_id) l
  ON l.object_id = i.object_id
"""

CLOSEST_BARCODE_SQL = f"""
WITH ranked AS (
  SELECT unit_id, barcode, row_number() OVER (PARTITION BY unit_id ORDER BY
    CASE WHEN {_DAY} < CAST(valid_from AS DATE) THEN CAST(valid_from AS DATE) - {_DAY}
         WHEN {_DAY} > CAST(valid_to AS DATE) THEN {_DAY} - CAST(valid_to AS DATE) ELSE 0 END,
    valid_from DESC, barcode) AS rn
  FROM barcode)
SELECT u.unit_id, r.barcode FROM (SELECT DISTINCT unit_id FROM article_unit) u
LEFT JOIN ranked r ON r.unit_id = u.unit_id AND r.rn = 1
"""

SUPPLIER_NAMES_SQL = f"""
WITH names AS (SELECT vendor_code, vendor_name FROM (
  SELECT vendor_code, {_VENDOR_NAME} AS vendor_name,
         row_number() OVER (PARTITION BY vendor_code ORDER BY vendor_id) AS rn FROM vendor_master) WHERE rn = 1)
SELECT c.vendor_code, n.vendor_name
FROM (SELECT DISTINCT attr_value AS vendor_code FROM article_attribute WHERE attr_class = 'CNUF') c
LEFT JOIN names n ON n.vendor_code = c.vendor_code
"""

_SECTIONS = ", ".join(f"'{c}'" for c in jobs.SALES_SECTION_CODES)
_FAMILIES = ", ".join(f"'{c}'" for c in jobs.RECEIPT_FAMILY_CODES)

MOVEMENTS_UNDER_SECTIONS_SQL = f"""WITH RECURSIVE {_TREE}
SELECT * FROM stock_movement WHERE unit_id IN (
  SELECT unit_id FROM article_unit u JOIN ancestors a ON a.article_id = u.article_id WHERE a.level = {jobs.SALES_LEVEL} AND a.node_id IN (
    SELECT child_id FROM hierarchy_link WHERE hierarchy_id = 1 AND child_level = {jobs.SALES_LEVEL} AND child_code IN ({_SECTIONS})))
"""


def _sales_margin_sql(periods: list[tuple[str, str]], labelled: bool) -> str:
    """The sales report over each ``[start, end)`` period, optionally with the period in front."""
    values = ", ".join(f"({_ts(s)}, {_ts(e)})" for s, e in periods)
    period_cols = "g.period_start, g.period_end, " if labelled else ""
    return f"""WITH RECURSIVE {_TREE},
periods AS (SELECT * FROM (VALUES {values}) v(period_start, period_end)),
nodes AS (SELECT DISTINCT child_id FROM hierarchy_link WHERE hierarchy_id = 1 AND child_level = {jobs.SALES_LEVEL}
          AND child_code IN ({_SECTIONS})),
chosen AS (SELECT DISTINCT article_id FROM ancestors WHERE level = {jobs.SALES_LEVEL} AND node_id IN (SELECT child_id FROM nodes)),
names AS (SELECT vendor_code, vendor_name FROM (
  SELECT vendor_code, {_VENDOR_NAME} AS vendor_name,
         row_number() OVER (PARTITION BY vendor_code ORDER BY vendor_id) AS rn FROM vendor_master) WHERE rn = 1),
bc AS (SELECT unit_id, barcode FROM (
  SELECT unit_id, barcode, row_number() OVER (PARTITION BY unit_id ORDER BY
    CASE WHEN {_DAY} < CAST(valid_from AS DATE) THEN CAST(valid_from AS DATE) - {_DAY}
         WHEN {_DAY} > CAST(valid_to AS DATE) THEN {_DAY} - CAST(valid_to AS DATE) ELSE 0 END,
    valid_from DESC, barcode) AS rn FROM barcode) WHERE rn = 1),
g AS (
  SELECT p.period_start, p.period_end, m.site_id, a.article_code, a.article_id, a.stat_code, m.unit_id, t.attr_value,
         CAST(-SUM(m.quantity) AS DECIMAL(38,3)) AS quantity_sold,
         CAST(-SUM(m.gross_amount) AS DECIMAL(38,4)) AS gross_revenue,
         CAST(-SUM(m.tax_amount) AS DECIMAL(38,4)) AS tax_value,
         CAST(-SUM(m.gross_amount - m.tax_amount) AS DECIMAL(38,4)) AS net_revenue,
         CAST(-SUM(m.cost_amount) AS DECIMAL(38,4)) AS cost_value,
         CAST(-SUM(COALESCE(m.gross_amount, 0) - COALESCE(m.tax_amount, 0) - COALESCE(m.cost_amount, 0)) AS DECIMAL(38,4)) AS net_margin
  FROM stock_movement m
  JOIN periods p ON m.moved_at >= p.period_start AND m.moved_at < p.period_end
  JOIN article_unit u ON u.unit_id = m.unit_id
  JOIN article a ON a.article_id = u.article_id
  JOIN article_attribute t ON t.article_id = a.article_id AND t.attr_class = 'CNUF'
   AND CAST(t.valid_from AS DATE) <= {_DAY} AND CAST(t.valid_to AS DATE) >= {_DAY}
  WHERE m.movement_type = 150 AND a.article_id IN (SELECT article_id FROM chosen)
  GROUP BY p.period_start, p.period_end, m.site_id, a.article_code, a.article_id, a.stat_code, m.unit_id, t.attr_value)
SELECT {period_cols}g.site_id, g.article_code, fr.label AS article_label, g.stat_code, bc.barcode,
       {", ".join(f"f.level{n}_code, f.level{n}_label" for n in range(2, 8))},
       g.attr_value AS vendor_code, n.vendor_name,
       g.quantity_sold, g.gross_revenue, g.tax_value, g.net_revenue, g.cost_value, g.net_margin
FROM g LEFT JOIN fr ON fr.object_id = g.article_id LEFT JOIN flat f ON f.article_id = g.article_id
LEFT JOIN bc ON bc.unit_id = g.unit_id LEFT JOIN names n ON n.vendor_code = g.attr_value
"""


SALES_MARGIN_SQL = _sales_margin_sql([jobs.SALES_PERIOD], labelled=False)
SALES_MARGIN_CLOSING_PERIODS_SQL = _sales_margin_sql(jobs.CLOSING_PERIODS, labelled=True)

_RECEIPTS_BODY = f"""WITH RECURSIVE {_TREE},
nodes AS (SELECT DISTINCT child_id FROM hierarchy_link WHERE hierarchy_id = 1 AND child_level = {jobs.RECEIPT_LEVEL}
          AND child_code IN ({_FAMILIES})),
chosen AS (SELECT DISTINCT article_id FROM ancestors WHERE level = {jobs.RECEIPT_LEVEL} AND node_id IN (SELECT child_id FROM nodes)),
ord AS (SELECT order_id, article_id, CAST(SUM(ordered_qty) AS DECIMAL(22,3)) AS ordered_qty FROM order_line GROUP BY ALL)
SELECT l.receipt_id, l.line_received_at, l.site_id, r.order_code, r.ordered_at, r.due_at, v.vendor_code,
       {_VENDOR_NAME.replace("vendor_name", "v.vendor_name")} AS vendor_name, l.article_code, fr.label AS article_label,
       {", ".join(f"f.level{n}_code" for n in range(2, 8))}, {", ".join(f"f.level{n}_label" for n in range(2, 8))},
       l.received_qty, l.free_qty, l.received_weight, l.free_weight,
       CAST(l.cost_price * l.price_factor AS DECIMAL(21,7)) AS cost_price,
       CAST(l.gross_price * l.price_factor AS DECIMAL(21,7)) AS gross_price,
       CAST(l.net_price * l.price_factor AS DECIMAL(21,7)) AS net_price,
       l.tax_rate, {_PURCHASE_VALUE} AS purchase_value, o.ordered_qty{{extra_col}}
FROM receipt_line l JOIN receipt r ON r.receipt_id = l.receipt_id JOIN vendor_master v ON v.vendor_id = r.vendor_id
LEFT JOIN ord o ON o.order_id = r.order_id AND o.article_id = l.article_id
LEFT JOIN fr ON fr.object_id = l.article_id LEFT JOIN flat f ON f.article_id = l.article_id
WHERE r.movement_type = 1 AND r.received_at >= {_RECEIPT_START} AND r.received_at < {_RECEIPT_END}
  AND l.article_id IN (SELECT article_id FROM chosen) {{extra_filter}}
"""

GOODS_RECEIPTS_SQL = _RECEIPTS_BODY.format(
    extra_col="", extra_filter=f"AND v.vendor_type = 1 AND l.site_id IN ({_SITES})")
GOODS_RECEIPTS_ALL_SITES_SQL = _RECEIPTS_BODY.format(extra_col=", v.vendor_type", extra_filter="")

SALES_BY_SECTION_SQL = f"""WITH RECURSIVE {_TREE},
sec AS (SELECT article_id, node_id AS section_id FROM ancestors WHERE level = 4),
g AS (
  SELECT m.site_id, s.section_id,
         CAST(-SUM(m.quantity) AS DECIMAL(38,3)) AS quantity_sold,
         CAST(-SUM(m.gross_amount) AS DECIMAL(38,4)) AS gross_revenue,
         CAST(-SUM(m.tax_amount) AS DECIMAL(38,4)) AS tax_value,
         CAST(-SUM(m.gross_amount - m.tax_amount) AS DECIMAL(38,4)) AS net_revenue,
         CAST(-SUM(m.cost_amount) AS DECIMAL(38,4)) AS cost_value,
         CAST(-SUM(COALESCE(m.gross_amount, 0) - COALESCE(m.tax_amount, 0) - COALESCE(m.cost_amount, 0)) AS DECIMAL(38,4)) AS net_margin
  FROM stock_movement m
  JOIN article_unit u ON u.unit_id = m.unit_id
  JOIN article a ON a.article_id = u.article_id
  JOIN article_attribute t ON t.article_id = a.article_id AND t.attr_class = 'CNUF'
   AND CAST(t.valid_from AS DATE) <= {_DAY} AND CAST(t.valid_to AS DATE) >= {_DAY}
  JOIN sec s ON s.article_id = a.article_id
  WHERE m.movement_type = 150 AND m.moved_at >= {_SALES_START} AND m.moved_at < {_SALES_END}
  GROUP BY m.site_id, s.section_id)
SELECT g.site_id, g.section_id, c.node_code AS section_code, fr.label AS section_label,
       g.quantity_sold, g.gross_revenue, g.tax_value, g.net_revenue, g.cost_value, g.net_margin
FROM g LEFT JOIN codes c ON c.node_id = g.section_id LEFT JOIN fr ON fr.object_id = g.section_id
"""

HIERARCHY_PLACEMENT_ISSUES_SQL = f"""WITH RECURSIVE {_TREE},
parents AS (SELECT child_id AS article_id, COUNT(*) AS n FROM hierarchy_link
            WHERE hierarchy_id = 1 AND {_VALID_ON_DAY} GROUP BY child_id),
found AS (SELECT article_id, COUNT(DISTINCT level) AS n FROM ancestors GROUP BY article_id)
SELECT a.article_id, COALESCE(p.n, 0)::BIGINT AS parent_count, COALESCE(f.n, 0)::INT AS levels_found,
       CASE WHEN COALESCE(p.n, 0) = 0 THEN 'orphan' WHEN p.n > 1 THEN 'ambiguous' ELSE 'incomplete' END AS issue
FROM (SELECT DISTINCT article_id FROM article) a
LEFT JOIN parents p ON p.article_id = a.article_id LEFT JOIN found f ON f.article_id = a.article_id
WHERE COALESCE(p.n, 0) <> 1 OR COALESCE(f.n, 0) < 6
"""

# Hierarchy and supplier resolved on each movement's own day.
SALES_POINT_IN_TIME_SQL = f"""WITH RECURSIVE
moves AS (SELECT *, CAST(moved_at AS DATE) AS day FROM stock_movement
          WHERE movement_type = 150 AND moved_at >= {_SALES_START} AND moved_at < {_SALES_END}),
days AS (SELECT DISTINCT day FROM moves),
links AS (
  SELECT day, child_id, child_level, parent_id FROM (
    SELECT d.day, h.child_id, h.child_level, h.parent_id,
           row_number() OVER (PARTITION BY d.day, h.child_id ORDER BY h.valid_from DESC, h.parent_id ASC NULLS LAST) AS rn
    FROM hierarchy_link h JOIN days d
      ON CAST(h.valid_from AS DATE) <= d.day AND CAST(h.valid_to AS DATE) >= d.day
    WHERE h.hierarchy_id = 1) WHERE rn = 1),
walk(day, descendant_id, ancestor_id, distance) AS (
  SELECT day, child_id, parent_id, 1 FROM links WHERE parent_id IS NOT NULL AND child_level = 8
  UNION ALL
  SELECT w.day, w.descendant_id, l.parent_id, w.distance + 1 FROM walk w
  JOIN links l ON l.day = w.day AND l.child_id = w.ancestor_id
  WHERE l.parent_id IS NOT NULL AND w.distance < 64),
sections AS (
  SELECT day, article_id, section_id FROM (
    SELECT w.day, w.descendant_id AS article_id, w.ancestor_id AS section_id,
           row_number() OVER (PARTITION BY w.day, w.descendant_id ORDER BY w.distance, w.ancestor_id) AS rn
    FROM walk w JOIN links n ON n.day = w.day AND n.child_id = w.ancestor_id WHERE n.child_level = 4) WHERE rn = 1)
SELECT m.site_id, s.section_id, t.attr_value AS vendor_code,
       CAST(-SUM(m.quantity) AS DECIMAL(38,3)) AS quantity_sold,
       CAST(-SUM(m.gross_amount) AS DECIMAL(38,4)) AS gross_revenue,
       CAST(-SUM(COALESCE(m.gross_amount, 0) - COALESCE(m.tax_amount, 0) - COALESCE(m.cost_amount, 0)) AS DECIMAL(38,4)) AS net_margin
FROM moves m
JOIN article_unit u ON u.unit_id = m.unit_id
JOIN sections s ON s.day = m.day AND s.article_id = u.article_id
JOIN article_attribute t ON t.article_id = u.article_id AND t.attr_class = 'CNUF'
 AND CAST(t.valid_from AS DATE) <= m.day AND CAST(t.valid_to AS DATE) >= m.day
GROUP BY m.site_id, s.section_id, t.attr_value
"""

RECEIPT_LINES_ONCE_SQL = "SELECT DISTINCT * FROM receipt_line"

STOCK_LEDGER_SQL = """
WITH s AS (
  SELECT site_id, unit_id, CAST(date_trunc('month', moved_at) AS DATE) AS month, SUM(quantity) AS change,
         SUM(CASE WHEN movement_type = 1 THEN quantity ELSE 0 END) AS received,
         SUM(CASE WHEN movement_type = 2 THEN quantity ELSE 0 END) AS returned,
         SUM(CASE WHEN movement_type = 17 THEN quantity ELSE 0 END) AS transferred,
         SUM(CASE WHEN movement_type = 50 THEN quantity ELSE 0 END) AS inventory,
         SUM(CASE WHEN movement_type IN (150, 151) THEN quantity ELSE 0 END) AS sold,
         SUM(CASE WHEN movement_type NOT IN (1, 2, 17, 50, 150, 151) THEN quantity ELSE 0 END) AS other
  FROM (SELECT DISTINCT * FROM stock_movement) GROUP BY ALL)
SELECT s.site_id, s.unit_id, s.month,
       CAST(COALESCE((SELECT SUM(e.change) FROM s e WHERE e.site_id = s.site_id AND e.unit_id = s.unit_id
                      AND e.month < s.month), 0) AS DECIMAL(38,3)) AS opening_qty,
       CAST(received AS DECIMAL(38,3)) AS received_qty, CAST(returned AS DECIMAL(38,3)) AS returned_qty,
       CAST(transferred AS DECIMAL(38,3)) AS transferred_qty, CAST(inventory AS DECIMAL(38,3)) AS inventory_qty,
       CAST(sold AS DECIMAL(38,3)) AS sold_qty, CAST(other AS DECIMAL(38,3)) AS other_qty,
       CAST((SELECT SUM(e.change) FROM s e WHERE e.site_id = s.site_id AND e.unit_id = s.unit_id
             AND e.month <= s.month) AS DECIMAL(38,3)) AS closing_qty
FROM s
"""

_REVIEW_DAY = f"DATE '{jobs.REVIEW_DAY}'"
_REVIEW_START, _REVIEW_END, _CLOSED_START, _CLOSED_END = (_ts(x) for x in (*jobs.REVIEW_PERIOD, *jobs.CLOSED_YEAR))


def _sections_on(day: str) -> str:
    return f"(WITH RECURSIVE {_TREE.replace(_DAY, day)} SELECT article_id, node_id FROM ancestors WHERE level = 4)"


SALES_RECONCILIATION_SQL = f"""
WITH sections AS {_sections_on(_REVIEW_DAY)},
suppliers AS (SELECT article_id, COUNT(*) AS n FROM article_attribute
              WHERE attr_class = 'CNUF' AND {_VALID_ON_DAY.replace(_DAY, _REVIEW_DAY)} GROUP BY article_id),
judged AS (
  SELECT m.site_id, COALESCE(m.gross_amount, 0) AS gross, p.n,
         CASE WHEN u.unit_id IS NULL THEN 'no_unit' WHEN a.article_id IS NULL THEN 'no_article'
              WHEN p.n IS NULL THEN 'no_supplier' WHEN s.node_id IS NULL THEN 'no_section'
              WHEN p.n > 1 THEN 'multiplied' ELSE 'reported' END AS outcome
  FROM stock_movement m LEFT JOIN article_unit u ON u.unit_id = m.unit_id
  LEFT JOIN article a ON a.article_id = u.article_id LEFT JOIN suppliers p ON p.article_id = u.article_id
  LEFT JOIN sections s ON s.article_id = u.article_id
  WHERE m.movement_type = 150 AND m.moved_at >= {_REVIEW_START} AND m.moved_at < {_REVIEW_END})
SELECT site_id, outcome, COUNT(*)::BIGINT AS movement_count, CAST(-SUM(gross) AS DECIMAL(38,4)) AS stored_revenue,
       CAST(CASE WHEN outcome IN ('multiplied', 'reported') THEN -SUM(gross * n) ELSE 0 END AS DECIMAL(38,4)) AS reported_revenue
FROM judged GROUP BY site_id, outcome
"""

CLOSING_RESTATEMENT_SQL = f"""
WITH old AS {_sections_on(f"DATE '{jobs.CLOSED_AT}'")}, new AS {_sections_on(_REVIEW_DAY)},
sales AS (
  SELECT m.site_id, -COALESCE(m.gross_amount, 0) AS revenue, m.loaded_at < TIMESTAMP '{jobs.CLOSED_AT} 00:00:00' AS on_time,
         o.node_id AS old_id, n.node_id AS new_id
  FROM (SELECT DISTINCT * FROM stock_movement) m JOIN article_unit u ON u.unit_id = m.unit_id
  LEFT JOIN old o ON o.article_id = u.article_id LEFT JOIN new n ON n.article_id = u.article_id
  WHERE m.movement_type = 150 AND m.moved_at >= {_CLOSED_START} AND m.moved_at < {_CLOSED_END}),
places AS (SELECT site_id, old_id AS section_id FROM sales WHERE old_id IS NOT NULL
           UNION SELECT site_id, new_id FROM sales WHERE new_id IS NOT NULL)
SELECT p.site_id, p.section_id,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE old_id = section_id AND on_time), 0) AS DECIMAL(38,4)) AS closed_revenue,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE old_id = section_id AND NOT on_time), 0) AS DECIMAL(38,4)) AS late_revenue,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE new_id = section_id AND old_id IS DISTINCT FROM section_id), 0)
          - COALESCE(SUM(revenue) FILTER (WHERE old_id = section_id AND new_id IS DISTINCT FROM section_id), 0)
            AS DECIMAL(38,4)) AS reclassified_revenue,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE new_id = section_id), 0) AS DECIMAL(38,4)) AS current_revenue
FROM places p JOIN sales s ON s.site_id = p.site_id AND (old_id = section_id OR new_id = section_id)
GROUP BY p.site_id, p.section_id
"""

VENDOR_SCORECARD_SQL = f"""
WITH delivered AS (
  SELECT v.vendor_code, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE CAST(r.received_at AS DATE) > CAST(r.due_at AS DATE)) AS late
  FROM receipt r JOIN vendor_master v ON v.vendor_id = r.vendor_id
  WHERE r.received_at >= {_REVIEW_START} AND r.received_at < {_REVIEW_END} GROUP BY v.vendor_code),
bought AS (
  SELECT v.vendor_code, SUM({_PURCHASE_VALUE}) AS value
  FROM (SELECT DISTINCT * FROM receipt_line) l JOIN receipt r ON r.receipt_id = l.receipt_id
  JOIN vendor_master v ON v.vendor_id = r.vendor_id
  WHERE r.received_at >= {_REVIEW_START} AND r.received_at < {_REVIEW_END} GROUP BY v.vendor_code),
sold AS (
  SELECT t.attr_value, -SUM(COALESCE(gross_amount, 0)) AS revenue,
         -SUM(COALESCE(gross_amount, 0) - COALESCE(tax_amount, 0) - COALESCE(cost_amount, 0)) AS margin
  FROM (SELECT DISTINCT * FROM stock_movement) m JOIN article_unit u ON u.unit_id = m.unit_id
  JOIN (SELECT DISTINCT article_id, attr_value FROM article_attribute
        WHERE attr_class = 'CNUF' AND {_VALID_ON_DAY.replace(_DAY, _REVIEW_DAY)}) t ON t.article_id = u.article_id
  WHERE m.movement_type = 150 AND m.moved_at >= {_REVIEW_START} AND m.moved_at < {_REVIEW_END} GROUP BY t.attr_value)
SELECT c.vendor_code, COALESCE(d.n, 0)::BIGINT AS receipt_count, COALESCE(d.late, 0)::BIGINT AS late_count,
       CAST(COALESCE(b.value, 0) AS DECIMAL(38,10)) AS purchase_value,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(38,4)) AS gross_revenue,
       CAST(COALESCE(s.margin, 0) AS DECIMAL(38,4)) AS net_margin
FROM (SELECT DISTINCT vendor_code FROM vendor_master) c LEFT JOIN delivered d ON d.vendor_code = c.vendor_code
LEFT JOIN bought b ON b.vendor_code = c.vendor_code LEFT JOIN sold s ON s.attr_value = c.vendor_code
"""
