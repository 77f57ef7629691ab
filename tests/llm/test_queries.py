"""End-to-end tests for the queries and the corpus pipeline on data directories."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from provendor import cli
from provendor.llm import queries
from provendor.sources.scratch import stage
from tests.llm.support import make_documents_df, generate_text, unpack_token_ids
from tests.llm.test_simhash import reference_fingerprint
from tests.support.executors import simulate_executor_loss
from tests.support.scratch import new_scratch


def read_column_by_key(folder, table_name, key_col, value_col):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )


def token_ids_crc32(ids):
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_column_by_key(small_dir, "documents", "doc_id", "text")


def test_fingerprints_are_hex_encoded_and_survive_executor_loss(
    spark, small_dir, texts
):
    groups = queries.simhash_groups(spark, small_dir)
    simulate_executor_loss(spark)
    actual = {row.doc_id: row.fingerprint for row in groups.collect()}
    assert actual == {
        doc_id: f"{reference_fingerprint(text):016x}" for doc_id, text in texts.items()
    }


def test_held_out_documents_are_excluded_from_training(spark, small_dir, texts):
    rows = queries.document_likelihoods(spark, small_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(b"%d" % i) % 7 == 2 for i in texts
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert all(
        row.score < 0 and (row.held_out or row.n_known == row.n_tokens) for row in rows
    )


def test_duplicate_rows_and_ids_are_each_scored_once(spark, tmp_path):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "a b c"),
        (None, "a"),
        (None, "a"),
        (4, None),
        (4, ""),
    ]
    make_documents_df(spark, rows, clashing="row score").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = Counter(
        (row.doc_id, row.n_tokens)
        for row in queries.document_likelihoods(spark, str(tmp_path)).collect()
    )
    assert actual == Counter(
        (doc_id, len((text or "").split()) + 1) for doc_id, text in rows
    )


def test_decoded_digests_match_source_texts(spark, small_dir, texts):
    actual = {
        row.doc_id: row.decoded_sha256
        for row in queries.byte_bpe_digests(spark, small_dir).collect()
    }
    assert actual == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_token_checksums_match_reference_tokenizer(
    spark, small_dir, texts, library_ids
):
    actual = {
        row.doc_id: row.ids_crc32
        for row in queries.token_file_index(spark, small_dir).collect()
    }
    assert actual == {
        doc_id: token_ids_crc32([*library_ids(text), 1])
        for doc_id, text in texts.items()
    }


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        parts = re.split(
            r"<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    actual = {
        row.page_id: row.text
        for row in queries.page_main_texts(spark, sample_dir).collect()
    }
    assert actual == {
        i: extract_article(page)
        for i, page in read_column_by_key(
            sample_dir, "pages", "page_id", "html"
        ).items()
    }


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    labels = read_column_by_key(sample_dir, "labels", "doc_id", "quality")
    rows = [
        row
        for row in queries.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) > 50 and sum(
        row.predicted == labels[row.doc_id] for row in rows
    ) >= 0.98 * len(rows)


@pytest.mark.usefixtures("spark")
def test_cli_saves_packed_pieces(small_dir, texts, out, library_ids):
    cli.main(
        ["packed_pieces", "--data-dir", small_dir, "--save", out], queries.COMMANDS
    )
    actual = {
        (row["doc_id"], row["start"]): row["ids_crc32"]
        for row in pq.read_table(out).to_pylist()
    }
    encoded = {doc_id: [*library_ids(text), 0] for doc_id, text in texts.items()}
    assert actual == {
        (i, start): token_ids_crc32(ids[start : start + 2048])
        for i, ids in encoded.items()
        for start in range(0, len(ids), 2048)
    }


def test_each_stage_produces_expected_output(spark, tmp_path, library_ids):
    footer = "This footer stands below many documents."
    long_text = generate_text(1000, 4000)
    clean_texts = {
        seed: generate_text(seed, 40 + seed**2 // 20) for seed in range(300)
    } | {300: long_text}
    rows = [
        (i, f"{text}\n{footer}" if i % 3 == 0 else text)
        for i, text in clean_texts.items()
    ]
    # Synthetic cases: low-quality text, an exact duplicate, a copy with an extra word, a duplicate row and empty texts.
    rows += [
        (seed, "!! ".join(generate_text(seed, 80).upper().split()))
        for seed in range(400, 450)
    ]
    rows += [
        (500, clean_texts[7]),
        (501, f"{long_text} appendix"),
        rows[1],
        (502, None),
        (503, ""),
    ]
    # Split the long text across two lines so that neither matches the original during line deduplication.
    rows += [
        (
            504,
            long_text[: len(long_text) // 2]
            + long_text[len(long_text) // 2 :].replace(" ", "\n", 1)
            + " appendix",
        )
    ]
    docs = make_documents_df(spark, rows, clashing="source score").withColumn(
        "n_chars", length("text").cast("long")
    )
    spark.range(0, 300, 2).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    id_counts_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, stage(stage_fn(spark, docs, str(tmp_path)))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    assert id_counts_by_stage == [
        Counter([*clean_texts, 1, 500, 501, 504]),
        Counter([*clean_texts, 1, 504]),
        Counter(list(clean_texts)),
    ]

    tokens = {doc_id: [] for doc_id in clean_texts}
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
        .orderBy("piece")
        .collect()
    ):
        tokens[piece.doc_id] += unpack_token_ids(piece.ids)
    assert tokens == {
        i: [*library_ids(text if i else f"{text}\n{footer}"), 0]
        for i, text in clean_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("line_dedup", [3, 3, None]),
        ("simhash_near_dedup", [1, 3, None]),
        ("best_fit_packing", [1, 2, 3, 3, None]),
    ],
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, name, ids):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 30)),
        (3, generate_text(1, 30)),
        (None, generate_text(2, 30)),
    ]
    docs = make_documents_df(spark, rows, clashing="n_chars key rows later id length")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    actual = result.collect()
    assert Counter(row.doc_id for row in actual) == Counter(ids)
    assert name == "best_fit_packing" or (
        result.dtypes == docs.dtypes and {row.n_chars for row in actual} == {"extra"}
    )


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    for table_name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{table_name}.parquet").slice(0, 0),
            tmp_path / f"{table_name}.parquet",
        )
    with new_scratch(spark) as remaining_entries:
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(remaining_entries) == 1
