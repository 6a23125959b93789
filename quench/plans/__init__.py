"""The sales mart: dimensions, facts, reports, checks, analytics and mart jobs.

Each query function takes DataFrames (or a :class:`quench.sources.tables.Sources`)
and returns a DataFrame.  Many modules also carry reference SQL, written in the
DuckDB dialect over views named like the raw tables, that states what a query
returns; the tests compare the Spark plans with it.
"""
