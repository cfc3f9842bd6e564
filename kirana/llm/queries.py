"""Jobs that apply the corpus operators to the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import alignment, byte_bpe, importance, jaccard_join, language, packing, quality_model, quality_rules, repeated_passages, secrets, token_shards
from kirana.llm.grouping import stored
from kirana.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id_column: str, folds: int):
    """The part of a repeatable split that a row belongs to."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def _ranks(name: str) -> dict[bytes, int]:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.learn_from(docs, _table(spark, folder, "labels").where(_fold("doc_id", 5) != 0))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the stated languages of three quarters of them."""
    docs = _table(spark, folder, "documents")
    trees = language.learn_from(docs.where(_fold("doc_id", 4) != 2))
    return (language.identify(docs.select("doc_id", "text"), trees)
            .select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def with_rule_verdict(docs: DataFrame, rules: list, text_column: str = "text") -> DataFrame:
    """``docs`` with their counts, ``base_failed`` for too few or too repetitive words, and ``kept``."""
    base_failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    rejected_by = quality_rules.verdict(rules)
    return (quality_rules.text_statistics(docs, text_column)
            .select("*", base_failed.alias("base_failed"), (~base_failed & rejected_by.isNull()).alias("kept"),
                    rejected_by.alias("rejected_by")))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of each document and whether the fixed limits and learned rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return with_rule_verdict(docs, quality_rules.learn_from(docs, _table(spark, folder, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document with digests of its ids and of the text decoded from them."""
    ranks = _ranks("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(_table(spark, folder, "documents"), ranks, decode=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _ranks("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order; one row per sequence as read back."""
    target = new_run_dir(spark, "token-shards")
    token_shards.write_training_order(_table(spark, folder, "documents"), _ranks("byte_bpe_50k.tiktoken"), target)
    return token_shards.read_training_order(spark, target).select("slot", "shard", "place",
                                                                  F.crc32("tokens").alias("ids_crc32"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that an earlier document holds too."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document; ``source`` is the owner and each document a repository of its own."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda span: span["kind"] != "keylike")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def number(condition):
        return F.size(F.filter("spans", condition)).cast("long")

    def of_kind(kind):
        return number(lambda span: span["kind"] == kind).alias(f"n_{kind}")

    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        number(lambda span: span["owners"] == 1).alias("n_of_one_owner"),
                        number(lambda span: span["owners"] > 1).alias("n_copied"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Five of a hundred documents of 20 words or more, drawn for their likeness to the benchmark's texts."""
    docs = _table(spark, folder, "documents")
    gains = importance.bucket_gains(importance.bucket_counts(docs),
                                    importance.bucket_counts(_table(spark, folder, "benchmark")))
    scored = importance.with_noise(importance.weigh_texts(docs, gains), seed=42)
    drawn = importance.draw_sample(scored, percent=5, least_words=20)
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links are in the corpus."""
    models = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(models, "byte_bpe_50k.json"), encoding="utf-8") as vocabulary:
        tokenizer_json = vocabulary.read()
    with open(os.path.join(models, "piece_bpe_32k.model"), "rb") as model:
        aligned = alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_json, model.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rated = alignment.rate_links(stored(aligned.select("id", "n_a", "n_b", "links", "block", digest), "aligned-tokens"))
    return rated.select(F.col("id").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best",
                        "count_sum", "groups_sha256")
