"""zaiko: inventory snapshot comparison on Apache Spark.

Stores count their stock in numbered upload slots, oldest count first. Each
count arrives either as a spreadsheet workbook (decoded into sheet rows) or as
flat stock and product-master tables. zaiko looks barcodes up in each count's
own master, totals the stock per product name, lines the counts of a store up
oldest to newest and derives what rose, fell, sold out, was restocked or is
new, with shelf labels, filters, summary counts, report tables and a durable
history of saved comparisons.

Every operator is a DataFrame -> DataFrame or Column -> Column function, so
Catalyst sees one declarative plan per job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
