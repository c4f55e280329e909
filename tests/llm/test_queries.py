"""Test the corpus queries against their reference SQL and on empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fanpulse.llm import queries
from fanpulse.queries import sql_for
from fanpulse.sources.datasets import table_path
from tests.support import sample_dir, collect_sorted_tuples

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
SCHEMAS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.warc_revisits: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string",
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.packed_sequences: "doc_id:bigint,token_start:bigint,n_tokens:int,bin_id:bigint",
    queries.jaccard_classes: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.token_shards: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    corpus_pipeline.run: "doc_id:bigint,token_start:bigint,n_tokens:int,bin_id:bigint",
}


@pytest.mark.parametrize("query", list(filter(sql_for, SCHEMAS)))
def test_query_matches_reference_sql(spark, query):
    data_dir = sample_dir("sf0.001")
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(sql_for(query)).to_arrow_table()
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("query", SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(table_path(sample_dir("sf0.001"), name))
        pq.write_table(schema.empty_table(), table_path(str(tmp_path), name))
    result_df = query(spark, str(tmp_path))
    assert result_df.schema.simpleString().startswith(f"struct<{SCHEMAS[query]}")
    assert result_df.count() == 0
