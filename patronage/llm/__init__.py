"""Operators for preparing language-model training text on Spark.

Each module holds one operator over a documents (or pages) table, and a query
function ``(spark, tables_dir)`` that applies it to the whole stored table.
The rest of the library does not depend on this subpackage.
"""
