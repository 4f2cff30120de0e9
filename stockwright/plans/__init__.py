"""Jobs and reports, one package per topic.

Each query is a function of ``(spark, data_dir)`` that reads its tables from an extract and
returns a DataFrame. Queries that depend on a planning date take ``as_of``, and those that write
tables take ``output_dir``. The calculation itself is a DataFrame transformation defined alongside
the query, or in ``stockwright.operators`` if several jobs share it.
"""
