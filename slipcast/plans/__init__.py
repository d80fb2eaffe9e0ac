"""Predefined jobs. Each takes a SparkSession and the directory of tracker tables and returns a DataFrame.

Each ``*_sql`` module holds the DuckDB SQL reference queries that the tests compare the corresponding jobs against.
"""
