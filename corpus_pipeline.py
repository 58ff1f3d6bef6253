"""Prepare a corpus for training: keep texts in a language, one of each near copy, nothing from benchmarks; pack the rest.

``run`` applies the stages to the documents of a folder.  Each stage's result
is written to the session's shared folder and read again, so a failure costs
one stage.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.decontamination import find_benchmark, hit_words, is_contaminated
from sheetfold.llm.jobs import LOWER_CASE_WORDS
from sheetfold.llm.language_mixture import UNDETERMINED, fit_languages, identify_languages
from sheetfold.llm.near_duplicates import without_near_duplicates
from sheetfold.llm.packing import pack_texts
from sheetfold.llm.tokenizer import read_tokenizer, tokenizer_path
from sheetfold.session import work_dir


# Texts in a language that the labels name have a familiar share of 0.6 and more, even short ones full of numbers; noise has less than 0.1.
LEAST_FAMILIAR = 0.25


def keep_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] | None = None, least_familiar: float = LEAST_FAMILIAR
) -> DataFrame:
    """Texts mainly in one of ``languages``, or in any language that labels name; a null ``lang`` becomes the estimate.

    Null texts and texts without letters go, and so do noise and texts in other
    languages, of which less than ``least_familiar`` resembles a learned one.
    Without any label to learn from, every text with letters stays.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model).filter((F.col("lang_pred") != UNDETERMINED) & (F.col("familiar") >= least_familiar))
    if languages is not None:
        found = found.filter(F.col("lang_pred").isin(*languages))
    columns = [F.col("doc")[c].alias(c) for c in docs.columns]
    columns[docs.columns.index("lang")] = F.coalesce("doc.lang", "lang_pred").alias("lang")
    return found.select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One text of each group of near copies: that with the smallest id."""
    return without_near_duplicates(docs, work_dir(spark, "drop_near_duplicates"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts of which less than a twentieth repeats the benchmark."""
    found = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(~is_contaminated(hit_words(F.col("spans")), F.col("n_words"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, one row for each piece of a text with its token ids."""
    packed = pack_texts(docs, read_tokenizer(tokenizer_path(LOWER_CASE_WORDS)), keep=["doc_id"])
    return packed.select("doc.doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    folder, docs = work_dir(spark, "corpus_pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
