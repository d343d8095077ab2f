"""DuckDB SQL stating what the evaluation jobs return, used as test oracles."""

_SCORED = """(SELECT *, (list_position(probs, list_max(probs)) - 1)::INTEGER AS prediction
   FROM scores WHERE label IS NOT NULL AND probs IS NOT NULL{extra})"""


def _scored(where: str = "") -> str:
    return _SCORED.format(extra=(" AND " + where) if where else "")


ARGMAX_LABELS_SQL = """
SELECT run_id, task, line_no, split, label, (list_position(probs, list_max(probs)) - 1)::INTEGER AS prediction
FROM scores WHERE probs IS NOT NULL"""

ACCURACY_SQL = f"""
SELECT run_id, split, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
       (count(*) FILTER (WHERE prediction = label)) / count(*)::DOUBLE AS accuracy
FROM {_scored()} GROUP BY run_id, split"""

_CLASSES = """cls AS (SELECT DISTINCT run_id, c FROM (SELECT run_id, label AS c FROM s UNION ALL SELECT run_id, prediction FROM s))"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS {_scored("split = 'test'")}, {_CLASSES},
cnt AS (SELECT run_id, label, prediction, count(*) AS n FROM s GROUP BY ALL)
SELECT a.run_id, a.c AS label, b.c AS prediction, coalesce(cnt.n, 0)::BIGINT AS n
FROM cls a JOIN cls b ON a.run_id = b.run_id
LEFT JOIN cnt ON cnt.run_id = a.run_id AND cnt.label = a.c AND cnt.prediction = b.c"""


def _per_class(where: str) -> str:
    return f"""s AS {_scored(where)}, {_CLASSES},
pc AS (
  SELECT cls.run_id, cls.c,
         coalesce((SELECT count(*) FROM s WHERE s.run_id = cls.run_id AND s.label = cls.c AND s.prediction = cls.c), 0) AS tp,
         (SELECT count(*) FROM s WHERE s.run_id = cls.run_id AND s.prediction = cls.c) AS predicted,
         (SELECT count(*) FROM s WHERE s.run_id = cls.run_id AND s.label = cls.c) AS support
  FROM cls),
pm AS (
  SELECT run_id, c, support,
         coalesce(tp / nullif(predicted, 0)::DOUBLE, 0) AS precision,
         coalesce(tp / nullif(support, 0)::DOUBLE, 0) AS recall
  FROM pc),
pf AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM pm),
acc AS (SELECT run_id, count(*) AS n, (count(*) FILTER (WHERE prediction = label)) / count(*)::DOUBLE AS accuracy FROM s GROUP BY run_id)"""


MACRO_METRICS_SQL = f"""
WITH {_per_class("task = 'A' AND split = 'test'")}
SELECT acc.run_id, acc.accuracy, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1
FROM acc JOIN pf USING (run_id) GROUP BY acc.run_id, acc.accuracy"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_per_class("split = 'test'")}
SELECT run_id, c::VARCHAR AS name, precision, recall, f1, support::BIGINT AS support FROM pf
UNION ALL
SELECT run_id, 'accuracy', accuracy, accuracy, accuracy, n FROM acc
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM pf GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT FROM pf GROUP BY run_id"""

BINARY_METRICS_SQL = f"""
WITH s AS {_scored("task = 'B' AND split = 'test'")},
c AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS ok,
             count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
             count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn FROM s GROUP BY run_id),
m AS (SELECT run_id, ok / n::DOUBLE AS accuracy, coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision,
             coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall FROM c)
SELECT run_id, accuracy, precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m"""

CROSS_ENTROPY_SQL = f"""
SELECT run_id, split, count(*) AS n, avg(-ln(least(greatest(probs[label + 1], 1e-7), 1 - 1e-7))) AS loss
FROM {_scored()} GROUP BY run_id, split"""

THRESHOLD_METRICS_SQL = f"""
WITH cells AS (SELECT run_id, split, unnest(probs) AS score, generate_subscripts(probs, 1) - 1 = label AS actual
               FROM {_scored("task = 'A'")}),
c AS (SELECT run_id, split, count(*) FILTER (WHERE score > 0.5 AND actual) AS tp,
             count(*) FILTER (WHERE score > 0.5 AND NOT actual) AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND actual) AS fn FROM cells GROUP BY ALL)
SELECT run_id, split, coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall FROM c"""


def _auc(score: str, out: str) -> str:
    return f"""(SELECT run_id, split,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS {out}
 FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, split ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
       FROM (SELECT run_id, split, ceil({score} * 199) AS bin, count(*) FILTER (WHERE actual) AS pos,
                    count(*) FILTER (WHERE NOT actual) AS neg FROM cells GROUP BY ALL))
 GROUP BY run_id, split)"""


ROC_AUC_SQL = f"""
WITH cells AS (SELECT run_id, split, unnest(probs) AS score, generate_subscripts(probs, 1) - 1 = label AS actual
               FROM {_scored()})
SELECT a.run_id, a.split, a.auc, b.auc_logits
FROM {_auc("score", "auc")} a JOIN {_auc("1 / (1 + exp(-score))", "auc_logits")} b USING (run_id, split)"""

RUN_LEADERBOARD_SQL = f"""
WITH a AS (SELECT task, run_id, count(*) AS n, (count(*) FILTER (WHERE prediction = label)) / count(*)::DOUBLE AS accuracy
           FROM {_scored("split = 'test'")} GROUP BY task, run_id)
SELECT task, run_id, n, accuracy, (rank() OVER (PARTITION BY task ORDER BY accuracy DESC))::INTEGER AS rank FROM a"""

ACCURACY_BY_TOPIC_SQL = rf"""
SELECT run_id, topic_key, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
       (count(*) FILTER (WHERE prediction = label)) / count(*)::DOUBLE AS accuracy
FROM (SELECT s.*, lower(regexp_replace(replace(trim(t.topic), 'İ', 'i̇'), '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')) AS topic_key
      FROM {_scored("task = 'B' AND split = 'test'")} s JOIN topic_messages t ON t.line_no = s.line_no)
GROUP BY run_id, topic_key"""

_FINAL = """(SELECT run_id, epoch, split, metric, arg_max_null(task, logged_at) AS task, arg_max_null(value, logged_at) AS value,
        max(logged_at) AS logged_at, count(*) AS logs FROM train_history GROUP BY run_id, epoch, split, metric)"""

FINAL_HISTORY_SQL = f"SELECT * FROM {_FINAL}"

LEARNING_CURVES_SQL = f"""
WITH f AS {_FINAL},
w AS (SELECT run_id, epoch, any_value(task) AS task,
  max(value) FILTER (WHERE split = 'train' AND metric = 'loss') AS train_loss,
  max(value) FILTER (WHERE split = 'validation' AND metric = 'loss') AS val_loss,
  max(value) FILTER (WHERE split = 'train' AND metric = 'accuracy') AS train_accuracy,
  max(value) FILTER (WHERE split = 'validation' AND metric = 'accuracy') AS val_accuracy,
  max(value) FILTER (WHERE split = 'train' AND metric = 'auc') AS train_auc,
  max(value) FILTER (WHERE split = 'validation' AND metric = 'auc') AS val_auc,
  max(value) FILTER (WHERE split = 'train' AND metric = 'precision') AS train_precision,
  max(value) FILTER (WHERE split = 'validation' AND metric = 'precision') AS val_precision,
  max(value) FILTER (WHERE split = 'train' AND metric = 'recall') AS train_recall,
  max(value) FILTER (WHERE split = 'validation' AND metric = 'recall') AS val_recall
  FROM f GROUP BY run_id, epoch)
SELECT *, CASE WHEN train_precision + train_recall <> 0 THEN 2 * train_precision * train_recall / (train_precision + train_recall) END AS train_f1,
          CASE WHEN val_precision + val_recall <> 0 THEN 2 * val_precision * val_recall / (val_precision + val_recall) END AS val_f1
FROM w"""

_PRESET = "CASE task WHEN 'A' THEN 28 WHEN 'B' THEN 24 END"

METRICS_AT_EPOCH_SQL = f"""
SELECT run_id, split, any_value(task) AS task, any_value(epoch)::INTEGER AS epoch,
       max(value) FILTER (WHERE metric = 'loss') AS loss, max(value) FILTER (WHERE metric = 'accuracy') AS accuracy
FROM {_FINAL} WHERE epoch = {_PRESET} GROUP BY run_id, split"""

BEST_EPOCH_BY_VALIDATION_SQL = f"""
WITH f AS {_FINAL},
v AS (SELECT * FROM f WHERE split = 'validation' AND metric = 'accuracy'),
b AS (SELECT run_id, any_value(task) AS task, arg_min(epoch, (-value, epoch))::INTEGER AS best_epoch, max(value) AS best_accuracy
      FROM v WHERE value IS NOT NULL GROUP BY run_id),
l AS (SELECT run_id, max(epoch)::INTEGER AS last_epoch FROM f GROUP BY run_id)
SELECT b.run_id, b.task, b.best_epoch, b.best_accuracy, l.last_epoch, b.best_accuracy - v.value AS gap
FROM b JOIN l USING (run_id) LEFT JOIN v ON v.run_id = b.run_id AND v.epoch = l.last_epoch"""

ACCURACY_SUMMARY_SQL = f"""
WITH f AS {_FINAL},
r AS (SELECT run_id, any_value(task) AS task FROM f GROUP BY run_id),
e AS (SELECT run_id, max(value) FILTER (WHERE split = 'train') AS training, max(value) FILTER (WHERE split = 'validation') AS validation
      FROM f WHERE metric = 'accuracy' AND epoch = {_PRESET} GROUP BY run_id),
t AS (SELECT run_id, (count(*) FILTER (WHERE prediction = label)) / count(*)::DOUBLE AS test FROM {_scored("split = 'test'")} GROUP BY run_id)
SELECT r.run_id, r.task, e.training, e.validation, t.test FROM r LEFT JOIN e USING (run_id) LEFT JOIN t USING (run_id)"""

CALIBRATION_CURVE_SQL = f"""
SELECT run_id, split, least(floor(list_max(probs) * 10), 9)::INTEGER AS bin, count(*) AS rows,
       avg(list_max(probs)) AS confidence, avg((prediction = label)::INTEGER::DOUBLE) AS accuracy
FROM {_scored()} GROUP BY ALL"""


COMPARE_RUNS_SQL = f"""
WITH v AS (SELECT task, run_id, line_no, bool_and(prediction = label) AS ok FROM {_scored("split = 'test'")} GROUP BY ALL),
c AS (SELECT a.task, a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared,
        count(*) FILTER (WHERE a.ok) AS right_a, count(*) FILTER (WHERE b.ok) AS right_b,
        count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a, count(*) FILTER (WHERE b.ok AND NOT a.ok) AS only_b
      FROM v a JOIN v b ON a.task = b.task AND a.line_no = b.line_no AND a.run_id < b.run_id GROUP BY ALL)
SELECT *, least(1.0, 2 * list_sum(list_transform(range(0, least(only_a, only_b) + 1), lambda i:
         exp(lgamma(only_a + only_b + 1) - lgamma(i + 1) - lgamma(only_a + only_b - i + 1) - (only_a + only_b) * ln(2))))) AS p_value
FROM c"""

CONFIDENT_ERRORS_SQL = f"""
WITH e AS (SELECT task, run_id, line_no, label, prediction, list_max(probs) AS confidence
           FROM {_scored("split = 'test'")} WHERE prediction <> label
           QUALIFY row_number() OVER (PARTITION BY task, run_id, line_no ORDER BY list_max(probs) DESC, prediction, label) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY task, run_id ORDER BY confidence DESC, line_no) AS rank FROM e)
SELECT r.*, t.topic, CASE WHEN task = 'A' THEN m.text ELSE t.text END AS text
FROM r LEFT JOIN messages m ON task = 'A' AND m.line_no = r.line_no LEFT JOIN topic_messages t ON task = 'B' AND t.line_no = r.line_no
WHERE rank <= 50"""
