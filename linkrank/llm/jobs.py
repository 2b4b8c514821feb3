"""Jobs over the text tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import bpe, decontaminate, licenses, pages, pii, quality, ranked_search, shards, spelling, token_files, toxicity
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.repeats import remove_repeats
from linkrank.plans.tables import read_table
from linkrank.session import scratch_dir


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements and verdicts of every document, from the rule ledger."""
    documents = read_table(spark, tables_dir, "documents")
    judged = documents.select("doc_id", quality.ledger(F.col("text")).alias("q"))
    m, failed = F.col("q.measured"), F.col("q.failed_rules")
    return judged.select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality.rejected(failed, quality.POLICIES["basic"]).alias("base_failed"),
        (~quality.rejected(failed, quality.POLICIES["standard"])).alias("kept"),
        failed.alias("failed_rules"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data and credentials in every document, counted and listed.

    ``base_sha256`` is a fingerprint of the spans with a fixed format (all but credentials).
    """
    documents = read_table(spark, tables_dir, "documents")
    model = pii.train_secret_model(documents)
    found = documents.select("doc_id", pii.find_spans(F.col("text"), model).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", pii.kind_name(s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind_no"] == pii.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind_no"] != pii.KINDS.index("secret"))
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("secret"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and texts in every document, with the licence and the match's score."""
    documents = read_table(spark, tables_dir, "documents")
    return licenses.scan(documents, licenses.template_table(spark))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of near-equal bytes, each text counted with one byte more."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1
    return shards.deal(documents, size).select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page, without menus, adverts and other boilerplate."""
    crawled = read_table(spark, tables_dir, "pages")
    extracted = crawled.select("page_id", "url", pages.extract(F.col("html")).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, with fingerprints of both."""
    ranks = ranks or bpe.default_ranks()
    encoded = bpe.encode(read_table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """All documents written as token files and read back from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = scratch_dir(spark, "tokens")
    token_files.write(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id)
    return token_files.read(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row for each document and item."""
    documents = read_table(spark, tables_dir, "documents")
    benchmark = read_table(spark, tables_dir, "benchmark")
    return documents.select("doc_id", F.inline(decontaminate.matches(F.col("text"), benchmark)))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=90)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a fingerprint of what is left."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the words of every benchmark item."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the documents with typing slips put in, each with its usual spelling."""
    words = spelling.words_with_slips(read_table(spark, tables_dir, "documents"))
    return spelling.group_variants(spelling.vocabulary(words))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the ids is held out from training, to measure the model."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.train(*toxicity.training_rows(documents, labels))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
