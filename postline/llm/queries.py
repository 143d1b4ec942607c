"""The operators applied to whole tables, each reduced to a short digest per document.

Every function takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm import (
    byte_pairs,
    chat,
    collocations,
    host_quality,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    piece_tokenizer,
    pseudonyms,
    vector_codes,
    vector_search,
)
from postline.sources.tables import read_table


def host_quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page measures of every document and whether the host-level rules keep it."""
    judged = host_quality.judge(read_table(spark, base_dir, "documents"))
    return judged.select(
        "doc_id",
        *[f"quality.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        *[f"quality.{m}" for m in ("base_failed", "host_rate", "kept")],
    )


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded to pieces with an end id and decoded again: the number of ids and digests of both."""
    model = piece_tokenizer.read_model()
    docs = read_table(spark, base_dir, "documents")
    done = docs.select("doc_id", piece_tokenizer.encode_and_decode("text", model).alias("done"))
    return done.select(
        "doc_id",
        F.size("done.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("done.ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("done.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms, and how many it held."""
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", pseudonyms.pseudonymized("text", pseudonyms.session_key(spark)).alias("found"))
    return found.select("doc_id", "found.text", "found.n_values")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with its sources evened out: shares by the square root of their sizes."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) formatted for training, then read back: digests of all
    turns and of what the model learns to say."""
    done = chat.format_conversations(chat.threaded(turns))
    turn = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    said = F.array_join(chat.read_learned("formatted", "learned"), "")
    return done.withColumn("turns", chat.read_turns("formatted")).select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), "").cast("binary"), 256).alias("turns_sha256"),
        F.length(said).cast("bigint").alias("loss_chars"),
        F.sha2(said.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by shingles of four words."""
    found = near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=4)
    return found.withColumnRenamed("id", "doc_id")


def _whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """The finite embeddings with their components times ``scale``, rounded down, as ``vector``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return table.where(finite).select("vec_id", whole.alias("vector"), "label")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others, components in whole 64ths."""
    vectors = _whole_vectors(read_table(spark, base_dir, "embeddings"), 64)
    return vector_search.highest_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language model's score of every document; a fifth of them, by a hash of the id, are not learnt from."""
    docs = read_table(spark, base_dir, "documents")
    fold = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 5
    scored = language_model.score_texts(docs, fold("doc_id") != 1)
    return scored.select(F.col("id").alias("doc_id"), (fold("id") == 1).alias("held_out"), *scored.columns[1:])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, told from its text; a fifth of them, by a hash of the id, are not learnt from."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language_id.detected("text", language_id.learn(docs, ~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return told.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again: the number of ids and digests of both."""
    vocabulary = byte_pairs.read_vocabulary()
    docs = read_table(spark, base_dir, "documents")
    done = docs.select("doc_id", byte_pairs.encode_and_decode("text", vocabulary).alias("done"))
    return done.select(
        "doc_id",
        F.size("done.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("done.ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("done.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def strongest_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    found = collocations.collocations(read_table(spark, base_dir, "documents"))
    return collocations.strongest(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding, its components in whole 1024ths, as four codes of a byte, with what the codes lose."""
    vectors = _whole_vectors(read_table(spark, base_dir, "embeddings"), 1024)
    found, books = vector_codes.compress(vectors, keep=("label",))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda a, b: a + b)
    coded = found.select(F.col("id").alias("vec_id"), code.alias("code"), error.alias("error"), "label")
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
