"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and writes its own result. Documents
may have any further columns, whatever their names; all but the last stage return them. An empty
table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import langid, neardups, packing, pseudonyms, storage, substrings
from feedlake.llm.bpe import read_vocabulary
from feedlake.session import run_dir

#: A document goes if no language has at least this share of its letters.
LEAST_LANGUAGE_SHARE = 1 / 3


def _aside(column: str) -> str:
    """The name of a document's column while an operator runs, which adds columns of its own."""
    return column if column in ("doc_id", "text") else f"document {column}"


def _set_aside(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({c: _aside(c) for c in docs.columns})


def _restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` under their own names, with `n_chars`, if there is one, as the length of the present texts."""
    if "n_chars" in docs.columns:
        result = result.withColumn(_aside("n_chars"), F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*[F.col(f"`{_aside(c)}`").alias(c) for c in docs.columns])


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Label documents with their language; those without letters or without a main language go, null and empty texts too."""
    own = _set_aside(docs)
    found = langid.identify(own, langid.learn(docs), keep=tuple(own.columns))
    kept = found.where((F.col("lang_pred") != langid.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return _restored(kept.withColumn(_aside("lang"), F.col("lang_pred")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, one row stays: that with the smallest id, and among rows with this id, with the smallest hash.

    Rows that repeat an id are told apart by their other columns: a different text under the same id is judged by itself.
    The rows that stay are chosen by ids and hashes; whole texts are looked up there without being sorted.
    """
    own = _set_aside(docs)
    rows = own.withColumn("row_hash", F.xxhash64(*[F.col(f"`{c}`") for c in own.columns]))
    groups = neardups.near_duplicates(rows.select(F.col("row_hash").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_hash"), "component_id").distinct()
    copies = rows.groupBy("row_hash").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    first = copies.join(groups, "row_hash").groupBy("component_id").agg(F.min(F.struct("doc_id", "row_hash", "copies")).alias("first"))
    stay = first.select("first.row_hash", "first.copies").checkpoint()
    once, repeated = (rows.join(stay.where(which).select("row_hash").hint("shuffle_hash"), "row_hash", "left_semi") for which in ("copies = 1", "copies > 1"))
    return _restored(once.union(repeated.dropDuplicates(["row_hash"])), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Passages that an earlier document holds go; a document that loses all its words goes with them. One without words stays."""
    cut = substrings.remove_repeated_passages(_set_aside(docs))
    return _restored(cut.where((F.col("n_removed") < F.col("n_words")) | (F.col("n_words") == 0)), docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Personal data give way to pseudonyms; every row stays."""
    return _restored(pseudonyms.pseudonymize(_set_aside(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; repeated rows as often as they occur, a null text as an empty one."""
    return packing.pack(docs.select("doc_id", "text"), read_vocabulary(packing.VOCABULARY))


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written as Parquet to the shared folder and read again."""
    folder = run_dir(spark, "corpus")
    docs = storage.read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
