"""Ready-made jobs with the signature ``job(spark, corpus)`` that run each corpus operator on full tables.

``corpus`` is a folder with a ``<table>.parquet`` file or folder for each table that the job reads: ``documents``
(doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding)
and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    floor,
    length,
    log2,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from wardhouse.llm.decontamination import find_contamination
from wardhouse.llm.frames import empty_if_null, materialize_and_clean_shuffle
from wardhouse.llm.html_text import extract_text, fit_block_tree, load_labelled_pages
from wardhouse.llm.near_duplicates import group_near_duplicates
from wardhouse.llm.packing import tokenize_and_split, pack_pieces
from wardhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from wardhouse.llm.repeats import find_repeats, bytes_outside_spans
from wardhouse.llm.search import quantise_vectors, top_k
from wardhouse.llm.sharding import Records, assign_shards, rebalance
from wardhouse.llm.token_cache import count_tokens
from wardhouse.llm.tokenization import Vocabulary
from wardhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from wardhouse.runtime.files import Folder
from wardhouse.runtime.scratch import create_scratch_folder

SEQUENCE_TOKENS = 2048
END_ID = 0
COUNTING_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
NUM_NEIGHBOURS = 5
VECTOR_SCALE = 256
QUERY_STRIDE = 50
URL_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model on all folds except the held-out one.

    The only metadata feature is a log-scale length bucket, so no language or source is scored as a whole.
    """
    length_bucket = floor(log2(_text_bytes() + 1))
    return fit_quality_model(
        docs, labels.filter(~_is_held_out()), metadata=[length_bucket]
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most one sequence and add the CRC-32 of each piece's token ids."""
    pieces = tokenize_and_split(
        docs,
        Vocabulary.load(PACKING_VOCABULARY, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the benchmark items found in each document within a 10% edit distance, with their distances."""
    flagged = find_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        "leaks.distance AS distances",
    )


def token_counts(
    spark: SparkSession,
    corpus: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length.

    Pass ``cache_dir`` to reuse the counts in later runs; by default the job creates an empty cache in scratch space.
    """
    vocabulary = Vocabulary.load(COUNTING_VOCABULARY, tokenizer_dir)
    docs = read_table(spark, corpus, "documents").withColumn("n_bytes", _text_bytes())
    counted = count_tokens(
        docs, vocabulary, cache_dir or create_scratch_folder(spark, "token-counts").path
    )
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality score and predicted label. Use the held-out rows to evaluate the model."""
    docs = read_table(spark, corpus, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_table(spark, corpus, "labels"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_shards(
    spark: SparkSession, corpus: str, shard_map_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and a position (``slot``) in it, using the size-balancing ``bytes`` strategy.

    Pass the ``shard_map_dir`` of earlier runs to rebalance their shards. ``grown_shard`` is null because, with this
    strategy, a document's shard at a higher shard count depends on the other documents.
    """
    folder = (
        Folder(spark, shard_map_dir)
        if shard_map_dir
        else create_scratch_folder(spark, "shard-maps")
    )
    doc_metadata = read_table(spark, corpus, "documents").select(
        "doc_id",
        (_text_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(empty_if_null("text").cast("binary")).alias("text_crc32"),
        xxhash64(empty_if_null("text")).alias("text_hash"),
    )
    rows = materialize_and_clean_shuffle(doc_metadata)
    record_spec = Records(group="text_hash")
    return assign_shards(
        rows, rebalance(rows, NUM_SHARDS, folder, record_spec), record_spec
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 200-byte substrings, and hash the remainder."""
    return find_repeats(read_table(spark, corpus, "documents")).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.stop - span.start)"
        ).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2(bytes_outside_spans(empty_if_null("text"), col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def packed_pieces(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    pieces = build_token_pieces(read_table(spark, corpus, "documents"), tokenizer_dir)
    return pack_pieces(
        materialize_and_clean_shuffle(pieces.drop("token_ids")), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 80% on five-word shingles."""
    return group_near_duplicates(read_table(spark, corpus, "documents"))


def nearest_vectors(spark: SparkSession, corpus: str) -> DataFrame:
    """For every fiftieth id, return the five other vectors with the highest integer inner product."""
    vectors = quantise_vectors(
        read_table(spark, corpus, "embeddings"), "vec_id", "embedding", VECTOR_SCALE
    )
    return top_k(
        vectors.filter(col("id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    ).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Apply the allow and block rules to each page's URL. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string").coalesce(1)
    return apply_url_rules(read_table(spark, corpus, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    pages = extract_text(
        read_table(spark, corpus, "pages"), fit_block_tree(load_labelled_pages(spark))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def _text_bytes() -> Column:
    return octet_length(empty_if_null("text")).cast("bigint")


def _is_held_out() -> Column:
    """Return whether a row is in the fold held out from training. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        0
    )
