"""Every job with a SQL statement of its result is compared with DuckDB.

The tables are the small scale and the copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

import oracle
from sentiframe.plans import (
    corpus, corpus_sql, evaluation, evaluation_sql, feeds, feeds_sql, lexicon, lexicon_sql,
    profiles, profiles_sql, splits, splits_sql,
)

CASES = {
    "tokenize_messages": (corpus.tokenize_messages, corpus_sql.TOKENIZE_MESSAGES_SQL),
    "token_frequencies": (corpus.token_frequencies, corpus_sql.TOKEN_FREQUENCIES_SQL),
    "corpus_stats": (corpus.corpus_stats, corpus_sql.CORPUS_STATS_SQL),
    "top_tokens": (corpus.top_tokens, corpus_sql.TOP_TOKENS_SQL),
    "build_vocab": (corpus.build_vocab, corpus_sql.BUILD_VOCAB_SQL),
    "topic_vocab": (corpus.topic_vocab, corpus_sql.TOPIC_VOCAB_SQL),
    "encode_tokens": (corpus.encode_tokens, corpus_sql.ENCODE_TOKENS_SQL),
    "pad_sequences": (corpus.pad_sequences, corpus_sql.PAD_SEQUENCES_SQL),
    "embedding_table": (corpus.embedding_table, corpus_sql.EMBEDDING_TABLE_SQL),
    "embed_sequences": (corpus.embed_sequences, corpus_sql.EMBED_SEQUENCES_SQL),
    "vector_coverage": (corpus.vector_coverage, corpus_sql.VECTOR_COVERAGE_SQL),
    "sequence_length_profile": (corpus.sequence_length_profile, corpus_sql.SEQUENCE_LENGTH_PROFILE_SQL),
    "top_tokens_per_topic": (corpus.top_tokens_per_topic, corpus_sql.TOP_TOKENS_PER_TOPIC_SQL),
    "encode_labels": (profiles.encode_labels, profiles_sql.ENCODE_LABELS_SQL),
    "encode_topic_labels": (profiles.encode_topic_labels, profiles_sql.ENCODE_TOPIC_LABELS_SQL),
    "prefix_topic": (profiles.prefix_topic, profiles_sql.PREFIX_TOPIC_SQL),
    "label_distribution": (profiles.label_distribution, profiles_sql.LABEL_DISTRIBUTION_SQL),
    "topic_label_distribution": (profiles.topic_label_distribution, profiles_sql.TOPIC_LABEL_DISTRIBUTION_SQL),
    "topic_count": (profiles.topic_count, profiles_sql.TOPIC_COUNT_SQL),
    "topic_sentiment_summary": (profiles.topic_sentiment_summary, profiles_sql.TOPIC_SENTIMENT_SUMMARY_SQL),
    "daily_sentiment_trend": (profiles.daily_sentiment_trend, profiles_sql.DAILY_SENTIMENT_TREND_SQL),
    "text_length_profile": (profiles.text_length_profile, profiles_sql.TEXT_LENGTH_PROFILE_SQL),
    "unknown_sentiment_report": (profiles.unknown_sentiment_report, profiles_sql.UNKNOWN_SENTIMENT_REPORT_SQL),
    "message_id_conflicts": (profiles.message_id_conflicts, profiles_sql.MESSAGE_ID_CONFLICTS_SQL),
    "late_landing_report": (profiles.late_landing_report, profiles_sql.LATE_LANDING_REPORT_SQL),
    "shuffle_rows": (splits.shuffle_rows, splits_sql.SHUFFLE_ROWS_SQL),
    "train_test_split": (splits.train_test_split, splits_sql.TRAIN_TEST_SPLIT_SQL),
    "validation_split": (splits.validation_split, splits_sql.VALIDATION_SPLIT_SQL),
    "split_distribution": (splits.split_distribution, splits_sql.SPLIT_DISTRIBUTION_SQL),
    "leak_free_split": (splits.leak_free_split, splits_sql.LEAK_FREE_SPLIT_SQL),
    "topic_turning_points": (profiles.topic_turning_points, profiles_sql.TOPIC_TURNING_POINTS_SQL),
    "grow_training_data": (feeds.grow_training_data, feeds_sql.GROW_TRAINING_DATA_SQL),
    "one_hot_labels": (splits.one_hot_labels, splits_sql.ONE_HOT_LABELS_SQL),
    "argmax_labels": (evaluation.argmax_labels, evaluation_sql.ARGMAX_LABELS_SQL),
    "accuracy": (evaluation.accuracy, evaluation_sql.ACCURACY_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    "macro_metrics": (evaluation.macro_metrics, evaluation_sql.MACRO_METRICS_SQL),
    "binary_metrics": (evaluation.binary_metrics, evaluation_sql.BINARY_METRICS_SQL),
    "classification_report": (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT_SQL),
    "cross_entropy": (evaluation.cross_entropy, evaluation_sql.CROSS_ENTROPY_SQL),
    "threshold_metrics": (evaluation.threshold_metrics, evaluation_sql.THRESHOLD_METRICS_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation_sql.ROC_AUC_SQL),
    "run_leaderboard": (evaluation.run_leaderboard, evaluation_sql.RUN_LEADERBOARD_SQL),
    "accuracy_by_topic": (evaluation.accuracy_by_topic, evaluation_sql.ACCURACY_BY_TOPIC_SQL),
    "final_history": (evaluation.final_history, evaluation_sql.FINAL_HISTORY_SQL),
    "learning_curves": (evaluation.learning_curves, evaluation_sql.LEARNING_CURVES_SQL),
    "metrics_at_epoch": (evaluation.metrics_at_epoch, evaluation_sql.METRICS_AT_EPOCH_SQL),
    "best_epoch_by_validation": (evaluation.best_epoch_by_validation, evaluation_sql.BEST_EPOCH_BY_VALIDATION_SQL),
    "accuracy_summary": (evaluation.accuracy_summary, evaluation_sql.ACCURACY_SUMMARY_SQL),
    "ingest_polarity_feed": (feeds.ingest_polarity_feed, feeds_sql.INGEST_POLARITY_FEED_SQL),
    "ingest_topic_feed": (feeds.ingest_topic_feed, feeds_sql.INGEST_TOPIC_FEED_SQL),
    "feed_file_report": (feeds.feed_file_report, feeds_sql.FEED_FILE_REPORT_SQL),
    "upsert_messages_by_id": (feeds.upsert_messages_by_id, feeds_sql.UPSERT_MESSAGES_BY_ID_SQL),
    "topic_standings_by_day": (feeds.topic_standings_by_day, feeds_sql.TOPIC_STANDINGS_BY_DAY_SQL),
    "upsert_topic_messages_by_id": (feeds.upsert_topic_messages_by_id, feeds_sql.UPSERT_TOPIC_MESSAGES_BY_ID_SQL),
    "fix_html": (lexicon.fix_html, lexicon_sql.FIX_HTML_SQL),
    "hashtag_counts": (lexicon.hashtag_counts, lexicon_sql.HASHTAG_COUNTS_SQL),
    "mention_counts": (lexicon.mention_counts, lexicon_sql.MENTION_COUNTS_SQL),
    "emoticon_counts": (lexicon.emoticon_counts, lexicon_sql.EMOTICON_COUNTS_SQL),
    "replace_emoticons": (lexicon.replace_emoticons, lexicon_sql.REPLACE_EMOTICONS_SQL),
    "calibration_curve": (evaluation.calibration_curve, evaluation_sql.CALIBRATION_CURVE_SQL),
    "compare_runs": (evaluation.compare_runs, evaluation_sql.COMPARE_RUNS_SQL),
    "confident_errors": (evaluation.confident_errors, evaluation_sql.CONFIDENT_ERRORS_SQL),
    "sentiment_lexicon": (lexicon.sentiment_lexicon, lexicon_sql.SENTIMENT_LEXICON_SQL),
    "label_agreement_by_id": (profiles.label_agreement_by_id, profiles_sql.LABEL_AGREEMENT_BY_ID_SQL),
    "token_document_frequency": (corpus.token_document_frequency, corpus_sql.TOKEN_DOCUMENT_FREQUENCY_SQL),
}

SCALES = ["sf0.001", "odd"]


def _dir(scale):
    root = os.environ["TEST_DATA_DIR"]
    d = os.path.join(root, scale)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(root.rstrip("/")), scale) if scale == "odd" else d
    return d


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    d = _dir(scale)
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    oracle.assert_matches(job(spark, d), oracle.duck(d), sql)
