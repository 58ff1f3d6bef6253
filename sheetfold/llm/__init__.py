"""Operations on training text: filters, near duplicates, packing, scoring and search.

Nothing else in the package imports this folder.  Every operator takes and
returns DataFrames; ``jobs`` applies them to the tables of a corpus folder.
"""
