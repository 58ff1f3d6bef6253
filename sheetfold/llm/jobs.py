"""Jobs over the text tables of a corpus folder: ``(spark, folder) -> DataFrame``.

Each applies one operator to a whole table.  Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm.decontamination import find_benchmark, hit_words, is_contaminated
from sheetfold.llm.language_mixture import fit_languages, identify_languages
from sheetfold.llm.language_model import score_texts
from sheetfold.llm.license_notices import find_licenses
from sheetfold.llm.near_duplicates import near_duplicate_groups
from sheetfold.llm.neighbours import search_neighbours
from sheetfold.llm.packing import pack_texts
from sheetfold.llm.quality_rules import fit_quality_rules, score_quality
from sheetfold.llm.token_counts import count_tokens
from sheetfold.llm.tokenizer import read_tokenizer, tokenizer_path
from sheetfold.llm.training_order import write_training_order
from sheetfold.llm.url_vocabulary import HostRule, judge_urls
from sheetfold.session import work_dir

LOWER_CASE_WORDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
URL_RULES = (HostRule("block", "net"), HostRule("allow", "example.net", "/en/"), HostRule("block", "example.com", "/de/"), HostRule("allow", "org", "/fr/"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(key: Column, by: int) -> Column:
    """A fixed, even split of rows: the CRC-32 of the id's digits modulo ``by``."""
    return F.crc32(key.cast("string").cast("binary")) % by


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(table(spark, folder, "documents"), keep=["doc_id"]).select("doc.doc_id", "license", "matches")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of every document; a third of the documents is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    found = identify_languages(docs, model, keep=["doc_id"]).select("doc.doc_id", "lang_pred", "score", "share", "languages")
    return found.withColumn("held_out", held_out)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    packed = pack_texts(table(spark, folder, "documents"), read_tokenizer(tokenizer_path(LOWER_CASE_WORDS)), keep=["doc_id"])
    return packed.select("doc.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, judged by their URLs."""
    judged = judge_urls(table(spark, folder, "pages"), URL_RULES, keep=["page_id"])
    return judged.select("doc.page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is; a seventh of the documents is held out from training."""
    held_out = F.coalesce(remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = score_texts(table(spark, folder, "documents"), ~held_out, work_dir(spark, "document_scores"), keep=["doc_id"])
    return scored.select("doc.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").withColumn("held_out", held_out)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages."""
    found = find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    counted = found.select("doc.doc_id", "n_words", hit_words(F.col("spans")).alias("n_hit"), "items", "spans")
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans",
    )


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards in training order; one row for each sequence."""
    tokenizer = read_tokenizer(tokenizer_path(LOWER_CASE_WORDS))
    return write_training_order(table(spark, folder, "documents"), tokenizer, work_dir(spark, "training_order"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    counted = count_tokens(table(spark, folder, "documents"), read_tokenizer(tokenizer_path(BYTE_LEVEL)), keep=["doc_id"])
    return counted.select("doc.doc_id", "n_tokens", "n_outside", "sections")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    found = near_duplicate_groups(table(spark, folder, "documents"), work_dir(spark, "duplicate_groups"), words=2)
    return found.withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the documents is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    rules = fit_quality_rules(docs, labels.filter(remainder(F.col("doc_id"), 5) != 0))
    held_out = F.coalesce(remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = score_quality(docs, rules, keep=["doc_id"]).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
