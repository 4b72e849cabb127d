"""gondola: retail extraction and reporting jobs on Spark.

Sales-and-margin, goods-receipt and active-link reports over a retail chain's
stock, purchasing and product-structure tables, plus the lookups they need
(product hierarchy, labels, barcodes, supplier names), data-quality audits,
and sinks that export results as row-capped workbooks, CSV or JSON Lines.
Every function takes and returns Spark DataFrames; nothing is collected.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks", "extract"]
