"""Named jobs over a corpus folder: each takes (spark, folder) and returns a DataFrame.

The folder holds the corpus tables as Parquet (``sheets``, ``sheet_rows``,
``schema_lines``, ``name_requests``, ``workbook_files``).  Jobs that write
(staged rows, quarantine lists, reports, state versions) write under a fresh
folder inside the session's ``spark.checkpoint.dir``.
"""
