"""Named corpus jobs ``job(spark, base_dir) -> DataFrame`` over the documents and pages tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrospark.llm import (byte_bpe, contamination, exact_copies, lm_scores, main_text, near_copies, packing, secrets,
                           shards, source_audit, token_files, toxicity, whitening)
from agrospark.sources.tables import read_table

SHARDS = 16
END_OF_TEXT = 2
END_OF_EXAMPLE = 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def in_training_part(id_col: str = "doc_id"):
    """Whether a labelled document is used for learning; a fifth, by CRC-32 of the id, is held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0


def exact_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts; the document with the highest id stays."""
    return exact_copies.exact_copies(read_table(spark, base_dir, "documents"), keep="largest")


def token_file_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to packed token-id files and read them back: position, length and checksum of each."""
    manifest = token_files.write_token_files(read_table(spark, base_dir, "documents"),
                                             tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_copies.near_copies(read_table(spark, base_dir, "documents"), words=4, percent=80)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in 13-word windows of benchmark items."""
    blocks = contamination.benchmark_blocks(read_table(spark, base_dir, "benchmark"))
    found = contamination.benchmark_hits(read_table(spark, base_dir, "documents"), blocks)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "spans")


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place all documents in 16 shards by id, and show where each would be with one shard more."""
    docs = read_table(spark, base_dir, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    grown = shards.shard_of(F.col("doc_id"), shards.even_tree(SHARDS + 1))
    return shards.place_rows(rows, shards.even_tree(SHARDS)).withColumn("grown_shard", grown)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by a model learnt from four fifths of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels").where(in_training_part()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (~in_training_part()).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "passages")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page, without menus, adverts and other parts beside the article."""
    return main_text.main_text(read_table(spark, base_dir, "pages"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How usual the wording of each document is, by trigram counts of all other documents."""
    return lm_scores.lm_scores(read_table(spark, base_dir, "documents"), order=3)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places and numbers of passwords, access keys and long hex strings in every document."""
    def kind_name(rule):
        return F.element_at(F.array(*(F.lit(r.kind) for r in secrets.RULES)), rule + 1)

    found = secrets.find_secrets(read_table(spark, base_dir, "documents"))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", kind_name(s["rule"]), s["start"], s["end"])), ",")
    def number_of(rule: int) -> Column:
        # One parameter only: Spark gives a second one the place in the array.
        return F.size(F.filter("secrets", lambda s: s["rule"] == rule)).cast("bigint")

    counts = (number_of(i).alias(f"n_{r.kind}") for i, r in enumerate(secrets.RULES))
    return found.select("doc_id", *counts, F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and give checksums of both."""
    found = byte_bpe.encode_texts(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens: where each piece lies, with its checksum."""
    pieces = packing.pack_texts(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_EXAMPLE)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the wording of each source lies from the other sources of its language, and the words it overuses."""
    return source_audit.source_divergence(read_table(spark, base_dir, "documents"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings along the 32 components of largest variance, with variance one along each.

    ``deviation`` is null where it is beyond a BIGINT.
    """
    model = whitening.fit_whitening(read_table(spark, base_dir, "embeddings"))
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return whitening.whitened(model).select(
        "vec_id", F.lit(model.rows).cast("bigint").alias("n"), F.col("deviation").try_cast("bigint").alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
