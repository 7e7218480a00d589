"""Each corpus operator applied to its whole table, with the parameters meant for production.

Every function takes (spark, data_dir), where ``data_dir`` holds the tables as ``<name>.parquet``.
Vocabulary files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import divergence, identifiers, idfiles, leaks, nearest, pieces, quality, toxicity, urls
from linetally.llm.overlap import overlap_groups
from linetally.llm.repeats import cut_repeats
from linetally.session import new_work_dir

#: Scores from here on count as label 1.
CUT_OFF = 0.3
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and digest of each document once strings of 100 bytes that occurred earlier are cut."""
    cut = cut_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    texts = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_and_decode(texts, vocabulary("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as compressed token ids and reads back where each one lies, with a checksum."""
    folder = new_work_dir(spark, "token-ids")
    idfiles.write_ids(_table(spark, data_dir, "documents"), folder, vocabulary("byte_bpe_50k.json"), end_id=2)
    return idfiles.checksums(idfiles.read_ids(spark, folder))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document under links of 85 % overlap between sets of four-word shingles."""
    return overlap_groups(_table(spark, data_dir, "documents"), words=4, share=0.85)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's word use lies from that of its peers, and the words that mark it most."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, how much of each kind, and a digest of what its form alone tells."""
    found = identifiers.find_identifiers(_table(spark, data_dir, "documents"))
    place = lambda s: F.concat_ws(":", s.kind, s.start, s.end)
    kinds = F.transform("identifiers", lambda s: s.kind)
    numbers = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in identifiers.KINDS]
    strict = F.array_join(F.transform(F.filter("identifiers", lambda s: s.strict), place), ",")
    spans = F.array_join(F.transform("identifiers", place), ",")
    return found.select("doc_id", *numbers, F.sha2(strict, 256).alias("base_sha256"), spans.alias("spans"))


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT_OFF).cast("int").alias("predicted"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is; a quarter of the labels is held out to measure that."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), _fold(4) == 2
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return _judged(toxicity.score(docs, model), held_out)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow each page's url."""
    return urls.judge(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is; a fifth of the labels is held out to measure that."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), _fold(5) == 0
    model = quality.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return _judged(quality.score(docs, model), held_out)
