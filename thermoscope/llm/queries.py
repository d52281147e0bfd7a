"""Jobs that apply the corpus operators to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm import conversations, katz, language, line_dedup, packing, repetition, simhash, templates
from thermoscope.llm import token_alignment, token_counts, token_files, url_filter
from thermoscope.llm.encoding import text_encoder
from thermoscope.session import scratch_path

FILE_END_ID, SEQUENCE_END_ID = 2, 1
MAX_TOKENS = 4096

#: (host, path, verdict)
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: sites to block if the caller names no list, each under every domain
SPAM_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
SPAM_DOMAINS = ["example.com", "example.net", "example.org"]


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's definition, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def bucket(key: str, buckets: int) -> Column:
    """A stable split of rows: the CRC-32 of the key's text by modulus."""
    return F.crc32(F.col(key).cast("string")) % buckets


def predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Returns doc_id, held_out (not learned from), lang_pred, score and accepted.
    """
    documents = table(spark, tables, "documents")
    dictionaries = language.learn_dictionaries(documents.where(bucket("doc_id", 4) != 2))
    rows = documents.select("doc_id", (bucket("doc_id", 4) == 2).alias("held_out"), language.language("text", dictionaries).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def write_and_read_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents to token files and reads them back.

    Returns doc_id, start, n_tokens and ids_crc32 as the files have them.
    """
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(table(spark, tables, "documents"), folder, lambda: text_encoder(definition, FILE_END_ID))
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = token_files.read_token_files(spark, folder, tasks)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return rows.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are long enough and not repetitive.

    Returns doc_id, the counts behind the verdict, base_failed and kept.
    """
    rows = table(spark, tables, "documents").select("doc_id", repetition.repetition("text").alias("m"))
    return rows.select("doc_id", "m.*", fails_basics(F.col("m")).alias("base_failed"), is_clean(F.col("m")).alias("kept"))


def fails_basics(measures: Column) -> Column:
    """Under 50 words, or over half of them in three-word windows that come again."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def is_clean(measures: Column) -> Column:
    return ~fails_basics(measures) & ~repetition.is_repetitive(measures)


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-copies of each document: doc_id, fingerprint (hexadecimal) and component_id."""
    rows = simhash.near_duplicates(table(spark, tables, "documents"), shingle_words=3, max_distance=3)
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("group").alias("component_id"))


def count_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it is over a context of 4096."""
    n_tokens = token_counts.token_counts("text", tokenizer_file("piece_bpe_32k.model"))
    rows = table(spark, tables, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return rows.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of up to 2048 tokens; one row for each piece."""
    pieces = packed(table(spark, tables, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset"
    )


def packed(documents: DataFrame) -> DataFrame:
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    return packing.pack(documents, ids="text", encode=lambda: text_encoder(definition, SEQUENCE_END_ID))


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain, word for word or with other values."""
    return templates.benchmark_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def judge_urls(spark: SparkSession, tables: str, blocklist: str | None = None) -> DataFrame:
    """Whether each page may be used, by rules on hosts and paths, then by a list of spam sites.

    ``blocklist`` is the path of a Parquet table of spam sites (host, path, verdict) of any
    size; without it a few built-in names are blocked. Returns page_id, host, path, rule
    (null if none fits) and verdict.
    """
    rules, spam = scratch_path(spark, "url-rules"), scratch_path(spark, "spam-sites")
    url_filter.write_url_list(spark.createDataFrame(URL_RULES, "host string, path string, verdict string"), rules)
    sites = [(f"{site}.{domain}", "", "block") for site in SPAM_SITES for domain in SPAM_DOMAINS]
    listed = spark.read.parquet(blocklist) if blocklist else spark.createDataFrame(sites, "host string, path string, verdict string")
    url_filter.write_url_list(listed, spam)
    url = F.col("url")
    pages = table(spark, tables, "pages").select("page_id", url_filter.host_of(url).alias("host"), url_filter.path_of(url).alias("path"))
    found = pages.select("*", url_filter.url_verdict("host", "path", rules).alias("r"), url_filter.url_verdict("host", "path", spam).alias("s"))
    return found.select("page_id", "host", "path", F.col("r.entry").alias("rule"), F.coalesce("r.verdict", "s.verdict", F.lit("allow")).alias("verdict"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is under a bigram model learned from six sevenths of them.

    Returns doc_id, held_out (not learned from), n_tokens, n_known, train_tokens,
    base_score and score.
    """
    held_out = bucket("doc_id", 7) == 2
    scores = katz.score_texts(table(spark, tables, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def report_repairs(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The faults and the repair of each conversation in ``ids``, also of those without any of the ``turns``.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit and
    repaired_sha256, of the repaired turns as lines of ``role:text``.
    """
    path = scratch_path(turns.sparkSession, "audits")
    conversations.audit_conversations(turns).write.parquet(path)
    audits = turns.sparkSession.read.parquet(path)
    digests = conversations.text_digests(conversations.repair_conversations(turns, audits))
    rows = ids.select("conv_id").unionByName(audits, True).unionByName(digests, True).groupBy("conv_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    rows = rows.agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts), F.coalesce(F.max("audit"), F.lit("")).alias("audit"), F.max("sha256").alias("sha256"))
    return rows.select("conv_id", *counts, "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def align_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their links are.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256, of
    the groups as text (empty for a document without tokens).
    """
    model = tokenizer_file("piece_bpe_32k.model")
    groups = token_alignment.token_groups(table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    path = scratch_path(spark, "token-groups")
    groups.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    scores = token_alignment.link_scores(spark.read.parquet(path), token_alignment.vocabulary_size(model), scratch_path(spark, "token-pairs"))
    return scores.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def drop_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that ten or more documents hold.

    Returns doc_id, n_lines, n_dropped and kept_sha256, of the lines that stay.
    """
    documents, index = table(spark, tables, "documents"), scratch_path(spark, "line-index")
    line_dedup.update_line_index(documents, index, min_documents=10)
    kept = line_dedup.drop_common_lines(documents, index)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
