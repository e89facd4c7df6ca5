"""Queries that run the training-data operators on a corpus directory with standard settings.

Large outputs are summarized as sizes and digests so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from glossmill.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    reply_trees,
    token_counts,
    token_shards,
    top_k,
    warc,
)
from glossmill.llm.chat_template import ChatTemplate
from glossmill.llm.tokenizer_files import tokenizer_path
from glossmill.plans.workspace import create_scratch_folder, repartition_small_scan

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table: documents, embeddings, pages or conversations."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read documents, repartitioning a single-file scan to parallelize shuffle-free operators."""
    docs_df = read_table(spark, corpus_dir, "documents")
    return (
        repartition_small_scan(docs_df) if len(docs_df.inputFiles()) == 1 else docs_df
    )


def unigram_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's pre-token count and best unigram segmentation length and score."""
    piece_scores = token_counts.read_piece_scores(tokenizer_path(PIECE_TOKENIZER))
    return token_counts.count_tokens(_read_documents(spark, corpus_dir), piece_scores)


def chat_digests(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows, parse the output back and compute its digests.

    Returns conv_id, n_turns, turns_sha256 (over each turn's role and text, each followed by a
    newline), loss_chars and loss_sha256 (over the text in the loss spans) and formatted_chars.
    """
    formatted_df = reply_trees.format_reply_chains(turns_df, template)
    parsed_df = formatted_df.select(
        "conv_id",
        template.turns("text").alias("turns"),
        template.learned_text("text", "loss_spans").alias("learned"),
        length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, marking the largest doc_id to keep."""
    return exact_dedup.mark_duplicates(
        read_table(spark, corpus_dir, "documents"), keep="largest"
    )


def token_shard_contents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write token shards, read them back and return each document's position and checksum."""
    shard_dir = f"{create_scratch_folder(spark)}/shards"
    docs_df = read_table(spark, corpus_dir, "documents")
    token_shards.write_token_shards(
        docs_df, shard_dir, tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return token_shards.read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th vec_id, excluding itself."""
    vectors_df = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding", 1024).alias("vector")
    )
    return top_k.top_inner_products(
        vectors_df.filter(col("vec_id") % 100 == 0), vectors_df, k=10
    )


def packed_pieces(docs_df: DataFrame) -> DataFrame:
    """Pack 2,048-token sequences; return each piece's checksum and document/sequence offsets."""
    sequences_df = packing.pack_sequences(
        docs_df, tokenizer_path(WORD_TOKENIZER), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.explode_segments(sequences_df).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run `packed_pieces` on the documents table."""
    return packed_pieces(read_table(spark, corpus_dir, "documents"))


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write pages as WARC files and read back each record's payload and revisit metadata."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir, max_payload_bytes=0).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every document's language, excluding the `held_out` third from training."""
    docs_df = read_table(spark, corpus_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language_id.train_language_model(docs_df.filter(~is_held_out))
    return language_id.identify_languages(
        _read_documents(spark, corpus_dir), model
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    encoded_df = bpe.encode_texts(_read_documents(spark, corpus_dir), tokenizer_file)
    return bpe.decode_ids(encoded_df, tokenizer_file).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def near_copy_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (Jaccard >= 0.8 on 5-word shingles)."""
    return jaccard_join.find_similar_components(
        read_table(spark, corpus_dir, "documents")
    )
