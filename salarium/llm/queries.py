"""The corpus jobs over a folder of Parquet tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.fingerprints import fingerprint, likeness
from salarium.llm.language import fit_languages, language_of
from salarium.llm.main_text import fit_main_text, main_text
from salarium.llm.mixing import permutation_key, plan_mix, with_shards, word_count
from salarium.llm.near_duplicates import near_duplicate_classes
from salarium.llm.ordering import in_ranges_with_next
from salarium.llm.packing import pack_documents
from salarium.llm.quality import ACCEPT, fit_quality, quality_score
from salarium.llm.search import build_index, search
from salarium.llm.secrets import PLAIN_KINDS, secret_spans
from salarium.llm.storage import stored
from salarium.llm.token_files import read_token_files, write_token_files
from salarium.llm.tokens import vocabulary_path
from salarium.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced version of it.

    The edited text ends in the beginning of the next document by doc_id, so
    ``near_edited`` shows how a fingerprint answers to half a text changing,
    and ``near_next`` what unrelated texts score.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    successor = Window.partitionBy("_range").orderBy("_borrowed", "doc_id")
    half = F.floor(F.length("text") / 2).cast("int")
    texts = (
        in_ranges_with_next(documents, "doc_id")
        .withColumn("next_text", F.coalesce(F.lead("text").over(successor), F.lit("")))
        .withColumn("edited", F.concat(F.left("text", F.length("text") - half), F.left("next_text", half)))
    )
    prints = texts.select(
        "_range",
        "_borrowed",
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"),
    ).withColumn("next_fingerprint", F.lead("fingerprint").over(successor))
    return prints.where(~F.col("_borrowed")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def held_out() -> Column:
    """True for the fourth of all documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out fourth."""
    documents = read_table(spark, data_dir, "documents")
    if documents.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean")
    model = fit_languages(documents.where(~held_out()))
    return documents.select(
        "doc_id", held_out().alias("held_out"), language_of(model, "text").alias("language")
    ).select("doc_id", "held_out", "language.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model that never saw the held-out fourth."""
    documents = read_table(spark, data_dir, "documents")
    if documents.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, score double, predicted int")
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality(documents, labels.where(~held_out()))
    return documents.select(
        "doc_id", held_out().alias("held_out"), quality_score(model, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of every document: how many of each plain kind, and where all of them are."""
    documents = read_table(spark, data_dir, "documents")

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return documents.select("doc_id", secret_spans("text").alias("found")).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in PLAIN_KINDS),
        F.expr(f"sha2(cast({joined(f'filter(found, s -> s.kind in {PLAIN_KINDS})')} as binary), 256)").alias("base_sha256"),
        F.expr(joined("found")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources to their target weights and report what the mix takes of each document."""
    sized = stored(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count("text").alias("size"), permutation_key().alias("key")
        ),
        "mixing",
    )
    return with_shards(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' tokens into sequences of 4096."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' tokens to compressed files, read them back and check each document's ids."""
    path = run_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary_path(), end=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth document, the ten documents that its words find best."""
    documents = read_table(spark, data_dir, "documents")
    queries = documents.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search(build_index(documents), queries)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text(fit_main_text(pages), "html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
