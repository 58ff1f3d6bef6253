"""sheetfold: consolidate messy spreadsheet exports into one record per order, on Spark.

Workbooks from many sources disagree on headers, repeat rows and split one
order or one person over many sheets.  The library conforms every sheet to a
configured standard record, cleans the person names that act as a key, merges
every sighting of an order by a deterministic "first non-null value wins"
rule, fills the gaps of each order from what ID-less rows (rosters, forms)
know about the same person, and writes one sorted report.

Every step is a DataFrame -> DataFrame function planned by Catalyst; only
workbook decoding and encoding run Python, inside executor tasks.
"""

from sheetfold.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
