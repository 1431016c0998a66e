"""Jobs over the stored tables below one folder: each function takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import hamming, html_text, lattice, mixing, ngram_join, packing, prefix_trie, secrets, token_archive, toxicity, vector_links, warc, whitening
from tidings.llm.common import fold, prepare, stored
from tidings.session import fresh_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizers(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def toxicity_scores(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learnt from two of three folds of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    index = toxicity.learn(docs, _table(spark, root, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs, index)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of 4096, each document followed by id 2."""
    path = f"{_tokenizers(tokenizer_dir)}/word_bpe_49k.json"
    return packing.pack(_table(spark, root, "documents"), path, end_id=2, keep_ids=False)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored web page."""
    return html_text.extract_main_text(_table(spark, root, "pages"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Reading order of all documents that mixes their sources by the square root of their sizes."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    records = warc.archive_round_trip(_table(spark, root, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind and their places."""
    return secrets.span_digest(secrets.scan_secrets(_table(spark, root, "documents")))


def text_likelihoods(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log likelihood of every document, learnt from six of seven folds."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = lattice.learn_and_score(docs, docs.where(~held_out), f"{_tokenizers(tokenizer_dir)}/piece_bpe_32k.model")
    return scored.withColumn("held_out", held_out)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document at a Jaccard similarity of 0.8 on five-word runs."""
    return ngram_join.similarity_classes(_table(spark, root, "documents"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links between equally labelled embeddings with a cosine of at least 0.98."""
    return vector_links.link_vectors(_table(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding among all of them."""
    codes = _table(spark, root, "embeddings").select("vec_id", hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest_codes(codes, codes.where("vec_id % 20 = 0"))


def branched_conversations(spark: SparkSession, root: str, block: int = 100, most_shared: int = 5) -> DataFrame:
    """Prefix nodes of conversations that start with the first turns of their block's first conversation.

    Conversation ``c`` takes between none and ``most_shared`` turns, by the checksum of its id, from the first id of its block of ids.
    """
    own = stored(prefix_trie.turn_sequences(_table(spark, root, "conversations")), "turn-sequences")
    heads = own.where(F.col("conv_id") % block == 0).select(F.col("conv_id").alias("base"), F.slice("turns", 1, most_shared).alias("head"))
    taken = fold(F.col("conv_id"), most_shared + 1).cast("int")
    head = F.slice(F.coalesce("head", F.slice("turns", 1, 0)), F.lit(1), taken)
    joined = own.join(heads, F.col("conv_id") - F.col("conv_id") % block == F.col("base"), "left")
    branched = joined.select("conv_id", F.concat(head, F.slice("turns", taken + 1, F.size("turns"))).alias("turns"))
    return prefix_trie.prefix_nodes(branched).drop("turn_id")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding, one row for each."""
    done = whitening.whiten(_table(spark, root, "embeddings"))
    parts = done.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"), "part.whitened", "part.explained", "identity_error")


def archived_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, each followed by id 0, written to a compact archive and read back."""
    folder = fresh_dir(spark, "token-archive")
    token_archive.write_tokens(_table(spark, root, "documents"), folder, f"{_tokenizers(tokenizer_dir)}/byte_bpe_50k", end_id=0)
    return token_archive.read_tokens(spark, folder, keep_ids=False)
