from pyspark.sql import functions as F

from opinio import session
from opinio.plans import corpus, reports
from opinio.sources.tables import read_reviews


def test_derived_tables_are_read_in_small_parts(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "READ_TOGETHER", 5_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    parts = read_reviews(spark, sf0001).select(F.input_file_block_length().alias("size"))
    for table in (session.stored_table(spark, str(tmp_path / "sizes"), lambda: parts), session.written_once(parts, "sizes")):
        assert table.agg(F.max("size")).first()[0] <= 5_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_vocabularies_read_the_stored_terms(spark, sf0001):
    for build in (corpus.vocabulary_top_k, corpus.vocabulary_fit_on_train, corpus.vocabulary_top_k_linear, corpus.encode_tokens,
                  reports.oov_rate_by_split):
        files = build(spark, sf0001).inputFiles()
        assert files and not any("reviews.parquet" in f for f in files), build.__name__
