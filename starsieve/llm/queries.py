"""Queries that run each corpus operator on a full dataset table with production settings.

The operators produce texts, ids and files. These queries reduce them to counts and digests so that
results can be compared without storing the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from starsieve.llm import (
    bpe,
    embedding_dedup,
    line_dedup,
    packing,
    quality,
    simhash,
    token_files,
    warc,
)
from starsieve.llm.arrays import ID_BYTES
from starsieve.llm.chat_layouts import normalize_turns
from starsieve.llm.chat_template import (
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from starsieve.llm.tokenization import resolve_tokenizer_path
from starsieve.llm.url_filter import ALLOW, BLOCK, UrlRule, evaluate_urls
from starsieve.sources.storage import new_workspace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# DuckDB SQL equivalent of archived_pages.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_path
    )
    return encoded.select(
        "doc_id",
        _n_tokens().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode_ids(spark, col("ids"), tokenizer_path), 256).alias(
            "decoded_sha256"
        ),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each segment's location."""
    return list_packed_segments(read_table(spark, sf_dir, "documents"))


def list_packed_segments(documents: DataFrame) -> DataFrame:
    """Run the :func:`packed_pieces` query on the given documents."""
    sequences = packing.pack_documents(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.explode_segments(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, group and group representative flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings")
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to compressed token files, then read back and summarize each document."""
    output_dir = str(new_workspace(spark, "tokens"))
    documents = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        documents, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        _n_tokens().alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files and read each record back through the merged index."""
    output_dir = str(new_workspace(spark, "crawl"))
    warc.write_archives(read_table(spark, sf_dir, "pages"), output_dir)
    records = warc.read_records(warc.read_index(spark, output_dir), output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, by a rule or through an alias."""
    return evaluate_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines in the corpus removed."""
    return line_dedup.dedupe_lines(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, failed lines and whether it passes the quality filter."""
    evaluated = quality.evaluate_documents(read_table(spark, sf_dir, "documents"))
    return evaluated.withColumn("clean_chars", length("text").cast("bigint")).drop(
        "text"
    )


def chat_round_trip(records: DataFrame) -> DataFrame:
    """Format JSON chat records, parse them back and return digests of the turns and loss text."""
    formatted = col("formatted")
    parsed = format_conversations(normalize_turns(records)).select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        extract_loss_text(formatted, col("loss_spans")).alias("loss"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _n_tokens() -> Column:
    return (octet_length("ids") / ID_BYTES).cast("bigint")
