"""Query entry points that take a SparkSession and a landing directory and return a DataFrame.

Queries connect the landing tables to the library's operators and jobs. Any writes go to a new
directory in the shared scratch space, so queries are safe to rerun without affecting a warehouse.

Most modules have a companion ``*_sql`` module with an independent reference implementation in
DuckDB SQL. The tests compare the results of the two.
"""
