"""Read the Parquet tables of a decoded corpus from one folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """The tables of one corpus folder, read lazily as Parquet.

    ``sheets`` holds one row per worksheet (id, workbook path, position, tab
    name, header row, file times); ``sheet_rows`` one row per data row with its
    cells aligned by position to the header row; ``schema_lines`` the column
    configuration; ``name_requests`` the lines of a people-to-look-up list;
    ``workbook_files`` raw files of a drop folder with their bytes.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    @property
    def sheets(self) -> DataFrame:
        return self.table("sheets")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    @property
    def schema_lines(self) -> DataFrame:
        return self.table("schema_lines")

    @property
    def name_requests(self) -> DataFrame:
        return self.table("name_requests")

    @property
    def workbook_files(self) -> DataFrame:
        return self.table("workbook_files")


def corpus(spark: SparkSession, folder: str) -> Corpus:
    return Corpus(spark, folder)
