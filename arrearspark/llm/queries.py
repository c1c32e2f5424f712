"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearspark.llm import languagemodel
from arrearspark.llm.boilerplate import extract_main_text, train_block_evidence
from arrearspark.llm.decontamination import find_benchmark_passages
from arrearspark.llm.language import identify_language, train_language_model
from arrearspark.llm.neardup import near_duplicates
from arrearspark.llm.packing import pack_documents
from arrearspark.llm.quality import score_quality, train_quality_model
from arrearspark.llm.repetition import find_periodic_runs
from arrearspark.llm.search import top_k_inner_products
from arrearspark.llm.tokencounts import count_tokens
from arrearspark.llm.toxicity import score_toxicity, train_toxicity_model
from arrearspark.llm.warc import mark_revisits, register_warc
from arrearspark.session import checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of each document, by the checksum of its id; NULL ids fall in fold -1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from a model learned on three of four folds."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = train_language_model(docs.where("not held_out"))
    return (identify_language(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model learned on four of five folds."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    model = train_quality_model(docs.where("not held_out"), _table(spark, data_dir, "labels"))
    return score_quality(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"),
        F.col("quality_good").alias("predicted"), "bad_lines")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learned on two of three folds."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = train_toxicity_model(docs.where("not held_out"), _table(spark, data_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("toxic_score").alias("score"),
        F.col("toxic").alias("predicted"), "toxic_sentences")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens: where each piece of a document lies."""
    docs = _table(spark, data_dir, "documents")
    return pack_documents(docs.select("doc_id", "text"), with_ids=False).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents hold passages of which benchmark items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "passages")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of word pairs are at least 80 % alike."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, on a grid of 1/256."""
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(sound).select("vec_id", grid.alias("vector"))
    found = top_k_inner_products(vectors, F.col("vec_id") % 50 == 0)
    return found.withColumn("score", F.col("score").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list them from there."""
    pages = _table(spark, data_dir, "pages").select(
        "page_id", "url", F.col("html").cast("binary").alias("payload"))
    name = F.lit("urn:page:")
    records = mark_revisits(pages).select(
        F.concat(name, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"), "payload",
        F.concat(name, F.col("original_id").cast("string")).alias("refers_to"))
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    register_warc(spark)
    records.write.format("warc").mode("append").save(folder)
    return archive_records(spark, folder)


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """List archived pages, with length and digest of the payloads as they are read.

    A revisit has no payload of its own: its length and digest are those that its headers state.
    """
    register_warc(spark)
    records = spark.read.format("warc")
    responses = records.option("payload", "true").load(folder).where("record_type = 'response'")
    revisits = records.option("payload", "false").load(folder).where("record_type = 'revisit'")
    # Base 32 as in the headers: five hexadecimal digits make four.
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1("payload"), at, 5), 16, 32), 4, "0")
                        for at in range(1, 41, 5)))
    digest = F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).try_cast("long")

    def listed(found: DataFrame, size: Column, digest: Column) -> DataFrame:
        return found.select(
            page("record_id").alias("page_id"), size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
            F.col("target_uri").alias("url"))

    return listed(responses, F.length("payload"), digest).unionByName(
        listed(revisits, F.col("payload_bytes"), F.substring_index("payload_digest", ":", -1)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_block_evidence(pages)).drop("html")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model learned on nine of ten folds."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "text")
    model = languagemodel.train_language_model(docs.where("not held_out"))
    return languagemodel.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", F.col("lm_score").alias("score"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document, and say which have more than 4096 tokens."""
    return count_tokens(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its number of periodic runs, the longest, and digests of all.

    ``runs_sha256`` is over a line "start,length,period" for each run; ``collapsed_sha256`` over the
    text without the repeats. The longest run's columns are NULL where there is none.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return find_periodic_runs(docs, with_texts=False).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(text.cast("binary"), 256).alias("runs_sha256"), "collapsed_sha256")
