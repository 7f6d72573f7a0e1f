"""Reference SQL (DuckDB dialect) for the tree-ensemble jobs.

The dumps are flattened with a recursive walk over their JSON children, and
every tree is walked for every training row by a second recursive query:
start at node 0, follow ``yes`` when the standardized feature is below the
threshold, ``no`` when it is not, and ``missing`` when it is null.
"""

_NODES = """
tree_docs(model, version, tree_id, j) AS (
  SELECT DISTINCT model, version, tree_id, CAST(dump AS JSON) FROM model_trees
  UNION ALL
  SELECT d.model, d.version, d.tree_id, c.value
  FROM tree_docs d, json_each(d.j, '$.children') c
), cards AS (
  SELECT DISTINCT model, version, link, coalesce(base_margin, 0.0) AS base_margin, features, feature_mean,
         feature_scale
  FROM model_cards
), raw_nodes AS (
  SELECT d.model, d.version, d.tree_id, CAST(d.j->>'nodeid' AS INTEGER) AS node_id,
         json_type(d.j, '$.leaf') IS NOT NULL AS is_leaf, d.j->>'split' AS split,
         CAST(d.j->>'split_condition' AS DOUBLE) AS threshold, CAST(d.j->>'leaf' AS DOUBLE) AS leaf_value,
         CAST(d.j->>'yes' AS INTEGER) AS yes, CAST(d.j->>'no' AS INTEGER) AS no_,
         CAST(d.j->>'missing' AS INTEGER) AS missing, c.features
  FROM tree_docs d JOIN cards c USING (model, version)
), nodes AS (
  SELECT model, version, tree_id, node_id, is_leaf,
         CASE WHEN is_leaf THEN NULL
              WHEN list_position(features, split) IS NOT NULL THEN list_position(features, split) - 1
              WHEN regexp_matches(split, '^f[0-9]+$')
                   AND CAST(substr(split, 2) AS INTEGER) < len(features) THEN CAST(substr(split, 2) AS INTEGER)
         END AS feature,
         threshold, leaf_value, yes, no_, missing
  FROM raw_nodes
)"""

_MARGINS = _NODES + """, rows_ AS (
  SELECT row_number() OVER () AS rid, * FROM labelled_days
), scenario_rows AS (
  SELECT * REPLACE (CASE WHEN categorie IN (1, 2, 3) THEN categorie ELSE 2 END AS categorie) FROM rows_
), inputs AS (
  SELECT r.rid, r.site_id, r.date, c.model, c.version, c.link, c.base_margin,
         [(CAST(r.ETo AS DOUBLE) - c.feature_mean[1]) / c.feature_scale[1],
          (CAST(r.VPD AS DOUBLE) - c.feature_mean[2]) / c.feature_scale[2],
          (CAST(r.soil_moisture AS DOUBLE) - c.feature_mean[3]) / c.feature_scale[3],
          (CAST(r.soil_temp AS DOUBLE) - c.feature_mean[4]) / c.feature_scale[4],
          (CAST(r.categorie AS DOUBLE) - c.feature_mean[5]) / c.feature_scale[5]] AS z
  FROM {rows} r CROSS JOIN cards c {card_filter}
), walk(rid, model, version, tree_id, node_id) AS (
  SELECT i.rid, i.model, i.version, t.tree_id, 0
  FROM inputs i JOIN (SELECT DISTINCT model, version, tree_id FROM nodes) t USING (model, version)
  UNION ALL
  SELECT w.rid, w.model, w.version, w.tree_id,
         CASE WHEN i.z[n.feature + 1] IS NULL THEN n.missing
              WHEN i.z[n.feature + 1] < n.threshold THEN n.yes ELSE n.no_ END
  FROM walk w
  JOIN nodes n ON n.model = w.model AND n.version = w.version AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN inputs i ON i.rid = w.rid AND i.model = w.model AND i.version = w.version
  WHERE NOT n.is_leaf
), leaves AS (
  SELECT w.rid, w.model, w.version, sum(n.leaf_value) AS leaf_sum
  FROM walk w JOIN nodes n ON n.model = w.model AND n.version = w.version AND n.tree_id = w.tree_id
                          AND n.node_id = w.node_id
  WHERE n.is_leaf GROUP BY w.rid, w.model, w.version
), margins AS (
  SELECT i.rid, i.site_id, i.date, i.model, i.version, i.link, i.base_margin + coalesce(l.leaf_sum, 0.0) AS margin
  FROM inputs i LEFT JOIN leaves l USING (rid, model, version)
)"""

TREE_NODES_SQL = f"""
WITH RECURSIVE {_NODES}
SELECT model, version, tree_id, node_id, is_leaf, CAST(feature AS INTEGER) AS feature, threshold,
       CASE WHEN is_leaf THEN leaf_value END AS leaf_value, yes AS "left", no_ AS "right", missing
FROM nodes
"""

ENSEMBLE_MARGIN_SQL = "WITH RECURSIVE " + _MARGINS.format(rows="rows_", card_filter="") + """
SELECT model, version, site_id, date, margin,
       CASE WHEN link = 'logistic' THEN 1.0 / (1.0 + exp(-margin)) END AS probability
FROM margins
"""


def _decisions(version: int, rows: str = "rows_") -> str:
    """CTE body ending in ``decided``: the scoring rules of one model version per row."""
    return _MARGINS.format(rows=rows, card_filter=f"WHERE c.version = {version}") + """, decided AS (
  SELECT c.rid, c.site_id, c.date, 1.0 / (1.0 + exp(-c.margin)) AS p, r.margin AS raw
  FROM margins c JOIN margins r ON c.rid = r.rid AND c.link = 'logistic' AND r.link = 'identity'
), scored AS (
  SELECT rid, site_id, date, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS pump_status_pred,
         CASE WHEN p >= 0.5 THEN p ELSE 1.0 - p END AS confidence,
         CASE WHEN p >= 0.5 THEN (CASE WHEN raw > 15.0 THEN 15.0 WHEN raw < 0.0 THEN 0.0 ELSE raw END) ELSE 0.0 END
           AS irrigation_volume_pred,
         raw AS raw_volume
  FROM decided
)"""


BATCH_SCORE_SQL = "WITH RECURSIVE " + _decisions(1) + """
SELECT site_id, date, pump_status_pred, confidence, irrigation_volume_pred, raw_volume FROM scored
"""

CONFUSION_COUNTS_SQL = "WITH RECURSIVE " + _decisions(1) + """, labelled AS (
  SELECT s.pump_status_pred, r.pump_status FROM scored s JOIN rows_ r USING (rid) WHERE r.pump_status IN (0, 1)
), cells(actual, predicted) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT c.actual, c.predicted, count(l.pump_status) AS "rows"
FROM cells c LEFT JOIN labelled l ON l.pump_status = c.actual AND l.pump_status_pred = c.predicted
GROUP BY c.actual, c.predicted
"""

_RATIO = "CASE WHEN {d} = 0 THEN 0.0 ELSE CAST({n} AS DOUBLE) / {d} END"

CLASSIFICATION_METRICS_SQL = "WITH RECURSIVE " + _decisions(1) + f""", labelled AS (
  SELECT s.pump_status_pred AS p, r.pump_status AS y, r.categorie FROM scored s JOIN rows_ r USING (rid)
  WHERE r.pump_status IN (0, 1)
), grouped AS (
  SELECT true AS is_total, NULL::INTEGER AS categorie, count(*) AS n, count_if(p = y) AS hit,
         count_if(p = 1 AND y = 1) AS tp, count_if(p = 1) AS pp, count_if(y = 1) AS ap FROM labelled
  UNION ALL
  SELECT false, categorie, count(*), count_if(p = y), count_if(p = 1 AND y = 1), count_if(p = 1), count_if(y = 1)
  FROM labelled GROUP BY categorie
), m AS (
  SELECT is_total, categorie, n, {_RATIO.format(n="hit", d="n")} AS accuracy,
         {_RATIO.format(n="tp", d="pp")} AS precision, {_RATIO.format(n="tp", d="ap")} AS recall
  FROM grouped
)
SELECT is_total, categorie, n AS "rows", accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

REGRESSION_METRICS_SQL = "WITH RECURSIVE " + _decisions(1) + """, e AS (
  SELECT r.irrigation_volume AS y, r.irrigation_volume - s.irrigation_volume_pred AS err
  FROM scored s JOIN rows_ r USING (rid) WHERE r.irrigation_volume IS NOT NULL
)
SELECT count(*) AS "rows",
       CASE WHEN var_pop(y) > 0 THEN 1.0 - avg(err * err) / var_pop(y) END AS r2,
       avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse
FROM e
"""

PREDICTION_ERROR_SQL = "WITH RECURSIVE " + _decisions(1) + """
SELECT r.site_id, r.date, r.pump_status, s.pump_status_pred, r.pump_status = s.pump_status_pred AS status_match,
       r.irrigation_volume, s.irrigation_volume_pred,
       abs(r.irrigation_volume - s.irrigation_volume_pred) AS volume_abs_error
FROM scored s JOIN rows_ r USING (rid)
WHERE r.pump_status IS NOT NULL AND r.irrigation_volume IS NOT NULL
"""

SCORED_SUMMARY_SQL = "WITH RECURSIVE " + _decisions(1) + """
SELECT site_id, count(*) AS total, CAST(count_if(pump_status_pred = 1) AS BIGINT) AS on_count,
       CAST(count_if(pump_status_pred = 0) AS BIGINT) AS off_count,
       count_if(pump_status_pred = 1) / count(*) AS on_share, count_if(pump_status_pred = 0) / count(*) AS off_share,
       coalesce(avg(CASE WHEN pump_status_pred = 1 THEN irrigation_volume_pred END), 0.0) AS mean_volume_on,
       coalesce(max(CASE WHEN pump_status_pred = 1 THEN irrigation_volume_pred END), 0.0) AS max_volume_on
FROM scored GROUP BY site_id
"""


_ALL_VERSIONS = _MARGINS.format(rows="rows_", card_filter="") + """, decided AS (
  SELECT c.rid, c.version, 1.0 / (1.0 + exp(-c.margin)) AS p, r.margin AS raw
  FROM margins c JOIN margins r ON c.rid = r.rid AND c.version = r.version
   AND c.link = 'logistic' AND r.link = 'identity'
), scored AS (
  SELECT rid, version, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS status,
         CASE WHEN p >= 0.5 THEN (CASE WHEN raw > 15.0 THEN 15.0 WHEN raw < 0.0 THEN 0.0 ELSE raw END) ELSE 0.0 END
           AS volume,
         raw
  FROM decided
)"""

SCORING_PARITY_SQL = "WITH RECURSIVE " + _ALL_VERSIONS + """
SELECT count(*) AS "rows", CAST(count_if(a.status <> b.status) AS BIGINT) AS status_mismatches,
       max(abs(a.volume - b.volume)) AS max_volume_gap, avg(abs(a.volume - b.volume)) AS mean_volume_gap,
       max(abs(a.raw - b.raw)) AS max_raw_gap
FROM scored a JOIN scored b ON a.rid = b.rid AND a.version = 1 AND b.version = 2
"""

WHAT_IF_SCENARIO_SQL = "WITH RECURSIVE " + _decisions(1, rows="scenario_rows") + """
SELECT r.site_id, r.date, r.categorie, CASE WHEN s.pump_status_pred = 1 THEN 'ON' ELSE 'OFF' END AS decision,
       s.confidence, s.irrigation_volume_pred AS volume, s.irrigation_volume_pred * 10.0 AS run_minutes,
       CAST(CASE r.categorie WHEN 1 THEN 0.95 WHEN 2 THEN 1.10 WHEN 3 THEN 1.20 END AS DOUBLE) AS class_kc,
       list_filter([
         CASE WHEN r.ETo > 4 THEN 'high_eto' WHEN r.ETo < 2 THEN 'low_eto' END,
         CASE WHEN r.VPD > 0.35 THEN 'high_vpd' WHEN r.VPD < 0.15 THEN 'low_vpd' END,
         CASE WHEN r.soil_moisture < 45 THEN 'dry' WHEN r.soil_moisture > 65 THEN 'wet'
              WHEN r.soil_moisture BETWEEN 50 AND 60 THEN 'optimal' END,
         CASE WHEN r.soil_temp < 8 THEN 'cold' WHEN r.soil_temp > 18 THEN 'hot' END,
         CASE WHEN s.pump_status_pred = 0 THEN 'no_irrigation' WHEN s.irrigation_volume_pred > 8 THEN 'heavy'
              WHEN s.irrigation_volume_pred > 4 THEN 'moderate' ELSE 'light' END
       ], lambda x: x IS NOT NULL) AS tags
FROM scored s JOIN scenario_rows r USING (rid)
"""

BUNDLE_ROUNDTRIP_SQL = """
WITH n AS (SELECT count(*) AS c FROM labelled_days), cols(output_column) AS (
  VALUES ('pump_status_pred'), ('confidence'), ('irrigation_volume_pred'), ('raw_volume'))
SELECT output_column, c AS rows_scored, CAST(0 AS BIGINT) AS mismatches, CAST(0 AS DOUBLE) AS max_abs_diff FROM cols, n
"""


def decisions_over(rows: str) -> str:
    """CTE body (after other CTEs) ending in ``scored``: version-1 decisions for the rows of CTE ``rows``.

    ``rows`` needs rid, site_id, date and the five model inputs.
    """
    body = _decisions(1, rows=rows)
    return body.replace("""), rows_ AS (
  SELECT row_number() OVER () AS rid, * FROM labelled_days
), scenario_rows AS (
  SELECT * REPLACE (CASE WHEN categorie IN (1, 2, 3) THEN categorie ELSE 2 END AS categorie) FROM rows_
), inputs AS (""", """), inputs AS (""")
