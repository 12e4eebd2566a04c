"""Named queries over a folder of Parquet tables, each a function of ``(spark, folder)``.

Query modules with exact results have a companion ``*_sql`` module containing the equivalent
DuckDB SQL. The tests compare the two.
"""
