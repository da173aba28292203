import pytest

from tests.support import assert_same_rows, run_sql
from tillroll.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.repeated_words: queries_sql.WORDS_WITHOUT_REPEATS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.archive_round_trip: queries_sql.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))
