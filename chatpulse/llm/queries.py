"""The corpus jobs as functions of (spark, data folder): each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import (cutting_stock, lexical_search, line_dedup, near_duplicates, nearest_neighbours, packing, personal_data, quality, substring_dedup, token_files, token_lexicon,
                           vectors)
from chatpulse.llm.tokens import tokenizer_path
from chatpulse.session import work_dir
from chatpulse.sources.tables import read_table


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a third of the documents, chosen by checksum, teaches nothing
    and so measures the classifier."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document through the compiled lexicon; digests of ids and texts."""
    docs = read_table(spark, data_dir, "documents")
    found = token_lexicon.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read them back: position, length and checksum."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings found for every fiftieth one, by cosine."""
    rows = vectors.usable(read_table(spark, data_dir, "embeddings"))
    return nearest_neighbours.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"), k=5)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that at least 5 documents share from all but the newest of them; counts and digests."""
    found = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", F.size("lines").cast("long").alias("n_lines"),
                        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                        F.sha2(F.array_join("kept", "\n").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of word pairs are at least 80% alike; the oldest of each group is kept."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document has; counts and a digest of the rest."""
    return substring_dedup.dedup_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into as few sequences of 4096 as possible."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document: counts and a digest of the certain spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s.getField("certain"))
    number = lambda kind: F.size(F.filter(certain, lambda s: s.getField("kind") == personal_data.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(number, ("email", "ip", "card", "phone")),
                        F.sha2(personal_data.spans_text(certain).cast("binary"), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048 with little padding."""
    return cutting_stock.pack_by_patterns(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, to find leaked test questions."""
    return lexical_search.ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
