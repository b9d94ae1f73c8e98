"""Ready-to-run jobs over a folder of document tables, one per operator.

Each takes (spark, tables_dir), applies one operator to the whole table it is
meant for and returns one row per document, page, conversation or match.
Tokenizer files come from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import (byte_bpe, chat_format, chat_repair, html_text, language_id, line_dedup, packing, quality_rules,
                           secret_scan, simhash_dedup, token_files, top_search, whitening)
from salesflow.llm.storage import work_path
from salesflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places of all matches."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    base = ("assign", "access", "hex")
    places = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return found.selectExpr(
        "doc_id", *(f"cast(size(filter(found, x -> x.kind = '{k}')) AS bigint) AS n_{k}" for k in base),
        f"sha2({places.format(f'filter(found, x -> x.kind IN {base})')}, 256) AS base_sha256",
        f"{places.format('found')} AS spans")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, at most three differing bits."""
    groups = simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, written to token files and read back from them."""
    docs = read_table(spark, tables_dir, "documents")
    manifest = token_files.write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), 0, work_path(docs, "token-files"))
    return token_files.read_tokens(manifest).select(
        "doc_id", "start", F.expr("cast(length(ids) div 4 AS bigint) AS n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches, by inner product, of every vector whose id is divisible by 20."""
    return top_search.top_matches(read_table(spark, tables_dir, "embeddings"), k=20, is_query="vec_id % 20 = 0")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")

    def digest(text: str | None) -> tuple[int, str, str]:
        ids = byte_bpe.encoded(text, byte_bpe.load_encoder(ranks))
        numbers = " ".join(map(str, np.frombuffer(ids, "<u4").tolist()))
        decoded = byte_bpe.decoded(ids, byte_bpe.load_tokens(ranks))
        return len(ids) // 4, hashlib.sha256(numbers.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()

    # Both ways in one step: each further one would start Python workers of its own, with their own tables.
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(digest, texts), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", digests.asNondeterministic()("text").alias("d")).select("doc_id", "d.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain text turns and digest what is read back from the result."""
    messages = conversations.withColumn("parts", chat_format.text_parts(F.col("text")))
    chats = chat_format.format_chats(messages).select("conv_id", "segments", chat_format.formatted().alias("chat"))
    read = chats.select("conv_id", F.length("chat").cast("bigint").alias("formatted_chars"),
                        chat_format.read_turns(F.col("chat")).alias("turns"),
                        chat_format.unescape_each(F.expr("filter(segments, s -> s.loss)")).alias("learnt"))
    turn_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turn_text, 256).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       "formatted_chars")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after line deduplication, and how many code points went."""
    docs = read_table(spark, tables_dir, "documents")
    before = docs.select("*", F.length("text").alias("chars_before"))
    return line_dedup.dedup_lines(before).select(
        "doc_id", "text", (F.col("chars_before") - F.length("text")).cast("bigint").alias("removed_chars"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", F.expr("cast(length(ids) div 4 AS bigint) AS length"),
                         F.crc32("ids").alias("ids_crc32"), F.col("doc_tokens").cast("bigint").alias("doc_tokens"),
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts that the quality rules use, and their verdict, for every document."""
    counts = quality_rules.measure(read_table(spark, tables_dir, "documents"))
    base = "(m.n_words < 50 OR 100 * m.n_repeat_words > 50 * m.n_words)"
    return counts.selectExpr(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        f"{base} AS base_failed", f"NOT {base} AND {quality_rules.verdict_sql()} AS kept")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the four directions in which the vectors differ most, each scaled to variance 1."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=4)


def repair_digests(conversations: DataFrame) -> DataFrame:
    """Repair conversations and digest their repaired turns; conversations left without turns are not listed."""
    report, turns = chat_repair.repair(conversations)
    # A turn and what is inserted beside it are one row here.
    lines = turns.groupBy("conv_id", "row_no").agg(F.sort_array(F.collect_list(
        F.struct("nth", F.concat_ws(":", "role", "text").alias("line")))).alias("lines"))
    texts = chat_repair.joined(lines.withColumn("repaired", F.array_join(F.transform("lines", lambda x: x["line"]), "\n")),
                               "repaired", "\n").select(F.col("conv_id").alias("id"), "repaired")
    return report.join(texts, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        *report.columns, F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents; the others are held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.expr("crc32(cast(doc_id AS string)) % 3 = 1")
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
