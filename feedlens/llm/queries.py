"""Queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_extract,
    sha1,
    sha2,
    size,
    to_json,
    transform,
)

from feedlens.frames import materialize, materialize_with_cleanup
from feedlens.llm.embeddings.dedup import near_duplicate_vectors
from feedlens.llm.jaccard.join import find_duplicate_groups
from feedlens.llm.language_id import fit_languages
from feedlens.llm.packing import pack, tokenize_into_pieces
from feedlens.llm.pii.detection import find_personal_data
from feedlens.llm.pii.identifiers import KINDS
from feedlens.llm.quality import assess_quality
from feedlens.llm.tables import read_corpus_table, read_documents, get_tokenizer_path
from feedlens.llm.tokens.sentence_piece import encode_and_decode
from feedlens.llm.toxicity.classifier import fit_toxicity
from feedlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    with_host_and_path,
)
from feedlens.llm.warc.collection import read_urls, resolve_revisits, write_collection
from feedlens.operators.skew import skew_aware_left_join
from feedlens.storage import create_scratch_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""
    annotated = find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return annotated.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def packing_plan(documents: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        documents, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fit plan for packing all documents into training sequences."""
    return packing_plan(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each page's URL using the rules, falling back to its path template.

    A page whose path ends in the ID of a labelled document inherits that document's quality label.
    """
    pages = with_host_and_path(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    )
    doc_id = regexp_extract("path", r"/([0-9]{1,18})(?:\.html|/)?$", 1).try_cast(
        "bigint"
    )
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = materialize(labels.agg((F.min("quality") == 0).alias("is_bad")), "labels")
    labelled = skew_aware_left_join(
        pages.select("page_id", "url", doc_id.alias("doc_id")), labels, "doc_id"
    )
    verdicts = filter_urls(labelled, URL_RULES, is_bad="is_bad")
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _is_in_fold(0, 5)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_duplicate_groups(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = _is_in_fold(1, 3)
    predictions = fit_languages(documents.where(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through indexed WARC archives and return payload sizes and digests."""
    pages = read_corpus_table(spark, data_dir, "pages")

    def write_and_read() -> DataFrame:
        collection_dir = create_scratch_dir(spark, "collection")
        write_collection(pages, collection_dir)
        payload_stats = read_urls(pages, collection_dir).select(
            "page_id",
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "record_type",
            "refers_to",
        )
        return resolve_revisits(payload_stats, "payload_bytes", "payload_digest")

    return materialize_with_cleanup(spark, "archived", write_and_read)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its quality score, and whether it is kept."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(read_documents(spark, data_dir))
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_and_decode(documents, get_tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
