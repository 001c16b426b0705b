"""Tests for the full-table queries and the corpus pipeline, using sample and empty tables."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from feedlens.frames import materialize, create_small_dataframe
from feedlens.llm import cli, queries, statements
from feedlens.llm.tables import read_corpus_table, get_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import (
    assert_matches_corpus_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    invalidate_shuffle_output,
    collect_rows,
    get_sample_dir,
)

TABLES = ("documents", "pages", "labels", "embeddings")
# Synthetic rows for cases missing from the samples: nulls, duplicate pages and duplicate vectors.
ADDED_ROWS = {
    "documents": [{"doc_id": -1}, {"doc_id": -2, "text": "", "lang": "en"}],
    "pages": [
        {"page_id": -1},
        *({"page_id": -n, "url": "a://b", "html": "é" * 500} for n in (2, 3)),
    ],
    "labels": [{"doc_id": -1}],
    "embeddings": [
        {"vec_id": -1},
        *({"vec_id": -n, "embedding": [n] * 64, "label": 1} for n in (2, 3)),
    ],
}


def write_samples(output_dir, transform):
    for name in TABLES:
        table = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(transform(name, table), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    def append_rows(name, table):
        return pa.concat_tables(
            [table, pa.Table.from_pylist(ADDED_ROWS[name], table.schema)]
        )

    return write_samples(tmp_path_factory.mktemp("corpus"), append_rows)


@pytest.fixture(scope="module")
def texts(corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_RULE_MATCHES_SQL),
        (queries.near_duplicate_documents, statements.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.document_quality, statements.DOCUMENT_COUNTS_SQL),
        (queries.near_duplicate_embeddings, statements.EMBEDDING_GROUPS_SQL),
    ],
    ids=["urls", "texts", "pages", "quality", "vectors"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    result = query(spark, corpus_dir)
    invalidate_shuffle_output(spark)
    assert_matches_corpus_sql(result, statement, corpus_dir)


def test_personal_data_digests(spark, corpus_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = brute_force.find_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_PATTERNS
        )
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert_same_rows(queries.personal_data_spans(spark, corpus_dir), expected)


def test_sentence_piece_digests(spark, corpus_dir, texts):
    reference = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = {doc_id: reference.encode(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference.decode([ids])[0]),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(queries.sentence_piece_digests(spark, corpus_dir), expected)


def test_packed_sequence_count_is_near_optimal(spark):
    packed = queries.packed_sequences(spark, get_sample_dir("sf0.01"))
    n_sequences, n_tokens = packed.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert n_sequences <= 1.01 * n_tokens / 1024


def test_language_id_accuracy_on_held_out_set(spark):
    documents = read_corpus_table(spark, get_sample_dir("sf0.01"), "documents")
    held_out = queries.document_languages(spark, get_sample_dir("sf0.01")).where(
        "held_out"
    )
    rows = held_out.join(documents, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.99 * len(rows) > 300


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark):
    labels = read_corpus_table(spark, get_sample_dir("sf0.1"), "labels")
    held_out = queries.toxicity_scores(spark, get_sample_dir("sf0.1")).where("held_out")
    positive_rates = dict(
        held_out.join(labels, "doc_id").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.02


def test_cli_writes_result_and_does_not_overwrite(spark, corpus_dir, texts, tmp_path):
    argv = ["document_quality", "--data", corpus_dir, "--output", str(tmp_path)]
    cli.run(spark, cli.build_parser().parse_args(argv))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.run(spark, cli.build_parser().parse_args(argv))
    assert spark.read.parquet(str(tmp_path / "document_quality")).count() == len(texts)


@pytest.mark.parametrize("query", [*cli.QUERIES.values(), corpus_pipeline.run])
def test_query_handles_empty_tables(spark, tmp_path, query):
    assert (
        query(spark, write_samples(tmp_path, lambda _, table: table[:0])).collect()
        == []
    )


def test_each_stage_processes_previous_stage_output(spark):
    # Synthetic documents: clean and low-quality text, an unknown script, a near-duplicate and PII.
    rows = [(n, generate_text(n, 100), "en", None) for n in range(20)]
    cjk_text = " ".join(chr(0x4E00 + n) * 3 for n in range(80))
    rows += [
        (20, None, None, None),
        (21, "buy " * 80, "en", 1),
        (22, cjk_text, None, 1),
        rows[0],
    ]
    rows.append((23, generate_text(0, 100) + " more", "en", 1))
    rows.append((24, f"{generate_text(24)} jo [at] example.org.", None, 1))
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string, n_chars bigint"
    )
    docs = with_conflicting_columns(
        docs, "kept", "score", "component_id", "spans", "masked", "length"
    )
    ids_by_stage, schema = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == schema
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
        )
    clean_ids = list(range(20))
    assert ids_by_stage == [
        [0, *clean_ids, 22, 23, 24],
        [0, *clean_ids, 23, 24],
        [*clean_ids, 24],
        [*clean_ids, 24],
    ]
    masked = f"{generate_text(24)} [EMAIL]."
    assert collect_rows(docs.where("doc_id = 24").select("text", "n_chars")) == [
        (masked, len(masked))
    ]

    reference = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    token_ids = [*reference.encode(masked, add_special_tokens=False).ids, 2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").where("doc_id = 24")
    checksum = zlib.crc32(
        b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
    )
    assert collect_rows(packed.select("length", "ids_crc32")) == [
        (len(token_ids), checksum)
    ]
