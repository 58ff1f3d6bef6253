"""Inputs and outputs: corpus tables, the column configuration, request lists, workbooks."""
