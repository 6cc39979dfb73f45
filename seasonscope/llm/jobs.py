"""Corpus jobs over the tables of a data folder, (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.session import work_dir

from . import (decontamination, fill_in_middle, inner_products, language, near_duplicates, packing, passages,
               personal_data, quality, sentence_pieces, sharding, token_files, whitening)
from .storage import held_out, read_table
from .tokens import TEXT_BYTES


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of its near duplicates: at least 85 %
    common shingles of three words."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of exact spans by kind, a digest of
    the exact spans, and all selected spans as kind:start:end."""
    documents = read_table(spark, data_dir, "documents")
    model = personal_data.train(documents)
    found = documents.select("doc_id", personal_data.personal_spans(model).alias("found"))
    exact = F.filter("found", lambda s: s.exact)

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, and whether it is accepted."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train(documents, read_table(spark, data_dir, "labels"))
    return (documents.select("doc_id", held_out().alias("held_out"), quality.quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.ACCEPT_SCORE).cast("int")))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """The shard and place of every document, with nearly equal bytes per shard."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    loads = sharding.slot_loads(records, "doc_id", "size")
    slot_map = sharding.save_slot_map(sharding.edit_slot_map(loads, shards), work_dir(spark, "slot-map"), version=1)
    return sharding.place_records(records, "doc_id", slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    found = decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more, with the passages."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    documents = read_table(spark, data_dir, "documents")
    found = language.language(language.train(documents))
    return documents.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with the others."""
    vectors = inner_products.whole_vectors(read_table(spark, data_dir, "embeddings"))
    return inner_products.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def token_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report every document as read back."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=2, vocabulary=50_257)
    records = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return (records.join(token_files.shard_offsets(spark, path), "shard")
            .select("doc_id", (F.col("ids_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))


def packed_documents(documents: DataFrame, capacity: int = 2048, text_bytes: int = TEXT_BYTES) -> DataFrame:
    """The place of every document piece in the training sequences."""
    pieces = packing.token_pieces(documents, tokenizer_file("word_bpe_49k.json"), capacity, end_id=0, text_bytes=text_bytes)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.best_fit(digests, capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors along their 16 leading principal components, at unit variance."""
    return whitening.whiten(whitening.whole_vectors(read_table(spark, data_dir, "embeddings")), k=16)


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and reordered for infilling, with digests of the result and
    of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def sentence_piece_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, as digests of the ids and of their decoded text."""
    pieces = sentence_pieces.encode_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    listed = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
