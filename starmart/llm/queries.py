"""Runnable jobs over a folder of text tables: ``(spark, source_dir) -> DataFrame``.

``source_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``. Each job applies
an operator of this package to the whole table and sums its result up per row. Long results, such as token
ids, appear as digests that can be compared between runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm import (decontamination, embedding_dedup, near_duplicates, piece_encoding,
                          quality_ranking, ranked_search, repeated_passages, secret_scan, spelling_variants, token_files,
                          vector_search)
from starmart.sources.files import new_scratch_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def piece_encoding_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again: token count and digests of both."""
    model = piece_encoding.model_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(map(str, range(piece_encoding.PieceEncoder(model).pieces.get_piece_size())))
        for batch in piece_encoding.decode_batches(piece_encoding.encode_batches(batches, model), model):
            ids = piece_encoding.id_lists(batch.column("ids"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                 pa.array([sha256(",".join([names[i] for i in x]).encode()).hexdigest() for x in ids], pa.string()),
                 pa.array([sha256(t.encode()).hexdigest() for t in batch.column("text").to_pylist()], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, source_dir, "documents").select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that repeat ten words or more of a benchmark item: words hit, items found, longest match."""
    found = decontamination.contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda i: i.isNotNull())))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        hex_digest(F.array_join(items, ",")).alias("items_sha256"), "contaminated",
        F.coalesce(F.array_max("matches.words"), F.lit(0)).alias("longest_match"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one kept of each."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"), shingle_words=4, similarity=0.8)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document. A quarter of the ids is held out of training, to measure accuracy on."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    ranking = quality_ranking.learn_quality(docs, labels.where(~held_out))
    return quality_ranking.score_quality(docs, ranking).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality_ranking.DECISION).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts of the general kinds, and where each match lies."""
    found = secret_scan.find_secrets(table(spark, source_dir, "documents"))
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, hex_digest(joined(F.filter("secrets", lambda s: s["kind"].isin(kinds)))).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.93 or more, and the one kept of each."""
    return embedding_dedup.near_duplicate_embeddings(table(spark, source_dir, "embeddings"), similarity=0.93)


def repeated_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 25 words or more that an earlier document has too: how many, their words, and where they lie.

    In scripts written without spaces, passages count from 75 letters on.
    ``n_repeats`` and ``repeats`` do the same for every repeated line or sentence, however short.
    """
    found = repeated_passages.repeated_passages(table(spark, source_dir, "documents"))

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["start"], s["end"])), ",")

    return found.select("doc_id", F.size("passages").cast("long").alias("n_passages"),
                        F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["words"]).alias("n_words"),
                        places("passages").alias("spans"), F.size("repeats").cast("long").alias("n_repeats"), places("repeats").alias("repeats"))


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: place, size and checksum of each document's ids."""
    path = new_scratch_dir(spark, "token-files")
    token_files.write_token_files(table(spark, source_dir, "documents"), path, token_files.tokenizer_path())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other embeddings, by Euclidean distance, of every hundredth one."""
    vectors = table(spark, source_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def best_documents_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents whose terms match each benchmark item best."""
    return ranked_search.ranked_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), k=10)


def word_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of the documents with their near words and usual form.

    One run in 31, chosen by a checksum of document and run, loses a letter first: known misspellings to find again.
    """
    words = spelling_variants.document_words(table(spark, source_dir, "documents"))
    mark = F.crc32(F.concat_ws(":", "doc_id", "word").cast("binary"))
    words = words.select("word", mark.alias("mark")).withColumn("cut", F.when(F.col("mark") % 31 == 0, (F.col("mark") % F.length("word")).cast("int")))
    shorter = F.concat(F.expr("left(word, cut)"), F.expr("substring(word, cut + 2)"))
    return spelling_variants.spelling_variants(words.select(F.when(F.col("cut").isNotNull(), shorter).otherwise(F.col("word")).alias("word")))
