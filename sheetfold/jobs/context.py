"""Shared loading for the named jobs."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sheetfold.operators.conform import SHEET_PROVENANCE
from sheetfold.operators.merge import RANK_PRECEDENCE
from sheetfold.plans.consolidate import rank_sheets, staged_rows
from sheetfold.session import work_dir
from sheetfold.sources.config import RecordSchema
from sheetfold.sources.tables import Corpus


@dataclass
class Context:
    spark: SparkSession
    folder: str

    @cached_property
    def corpus(self) -> Corpus:
        return Corpus(self.spark, self.folder)

    @cached_property
    def schema(self) -> RecordSchema:
        return RecordSchema.from_lines(self.corpus.schema_lines)

    @property
    def sheets(self) -> DataFrame:
        return self.corpus.sheets

    @property
    def rows(self) -> DataFrame:
        return self.corpus.sheet_rows

    def clean(self) -> DataFrame:
        return staged_rows(self.sheets, self.rows, self.schema)

    def ranked_clean(self, out: str) -> DataFrame:
        """``clean`` with the ranks of the sheets, which are written under ``out``, as precedence."""
        ranked = rank_sheets(self.sheets, os.path.join(out, "sheets"))
        return staged_rows(ranked, self.rows, self.schema, (*SHEET_PROVENANCE, *RANK_PRECEDENCE))

    def out_dir(self, job: str) -> str:
        return work_dir(self.spark, job)
