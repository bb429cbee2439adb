"""Each query with reference SQL returns exactly what DuckDB computes from it."""

import pytest
from compare import assert_same, duckdb_rows

from trendscore.plans import reports, scoring, words
from trendscore.plans.sql import names, reference_sql

QUERIES = {
    "history_stats": scoring.history_stats,
    "history_thresholds": scoring.history_thresholds,
    "rank_history": scoring.rank_history,
    "score_history_scan": scoring.score_history_scan,
    "rolling_thresholds": scoring.rolling_thresholds,
    "normalize_scores": scoring.normalize_scores,
    "load_alerts": scoring.load_alerts,
    "load_indication_rules": scoring.load_indication_rules,
    "flatten_indications": scoring.flatten_indications,
    "indication_base_scores": scoring.indication_base_scores,
    "document_table_scan": scoring.document_table_scan,
    "document_range_scan": scoring.document_range_scan,
    "expand_season_ranges": scoring.expand_season_ranges,
    "seasonal_weights": scoring.seasonal_weights,
    "orphan_indications": reports.orphan_indications,
    "term_counts": words.term_counts,
    "term_leaderboard": words.term_leaderboard,
    "hot_word_leaderboard": words.hot_word_leaderboard,
    "daily_top_words": words.daily_top_words,
    "hot_words_in_range": words.hot_words_in_range,
}


def test_every_sql_file_has_a_query():
    assert set(names()) == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    tables = data_dir / scale
    cols, rows = duckdb_rows(tables, reference_sql(name))
    df = QUERIES[name](spark, str(tables))
    assert_same(df, cols, rows)
