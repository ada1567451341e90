"""DuckDB reference SQL for scoring and evaluation, written for clarity rather than scale."""

from trendloom.plans.preparation_sql import TRAINING_ROWS


def scored(input_sql: str, model_name: str, features: tuple[str, ...]) -> str:
    """Build SQL to score a query with a saved model, running all trees per distinct feature vector."""
    feature_cols = ", ".join(features)
    return f"""
    WITH RECURSIVE model AS (FROM saved_models WHERE model_name = '{model_name}'),
    inputs AS MATERIALIZED ({input_sql}),
    points AS MATERIALIZED (
        SELECT row_number() OVER () AS point, {feature_cols},
               list_transform(feature_names, lambda name, i:
                   ([{feature_cols}][list_position({list(features)}, name)] - feature_means[i])
                   / feature_scales[i]) AS z
        FROM (SELECT DISTINCT {feature_cols} FROM inputs), model),
    trees AS (
        SELECT 'forest' AS member, generate_subscripts(forest, 1) AS tree,
               unnest(forest).nodes AS forest_nodes FROM model
        UNION ALL BY NAME
        SELECT 'boosted' AS member, generate_subscripts(boosted, 1) AS tree,
               unnest(boosted).class_code AS class_code, unnest(boosted).nodes AS boosted_nodes
        FROM model),
    nodes AS MATERIALIZED (
        SELECT member, tree, generate_subscripts(forest_nodes, 1) - 1 AS node,
               unnest(forest_nodes, max_depth := 2) FROM trees
        UNION ALL BY NAME
        SELECT member, tree, class_code, generate_subscripts(boosted_nodes, 1) - 1 AS node,
               unnest(boosted_nodes, max_depth := 2) FROM trees),
    walk AS (
        SELECT point, z, member, tree, 0 AS node FROM points, trees
        UNION ALL
        SELECT point, z, member, tree,
               CASE WHEN z[feature + 1] <= threshold THEN low_child ELSE high_child END
        FROM walk JOIN nodes USING (member, tree, node) WHERE feature IS NOT NULL),
    classes AS (
        SELECT (generate_subscripts(class_names, 1) - 1)::INT AS code,
               unnest(class_names) AS class_name, unnest(logistic, max_depth := 2)
        FROM model),
    leaves AS (
        SELECT point, code, avg(shares[code + 1]) AS p_forest,
               coalesce(sum(margin) FILTER (class_code = code), 0) AS margin
        FROM walk JOIN nodes USING (member, tree, node), classes
        WHERE feature IS NULL GROUP BY point, code),
    weighted AS (
        SELECT *, intercept + list_inner_product(weights, z) AS linear,
               exp(margin - max(margin) OVER (PARTITION BY point)) AS w_boosted,
               exp(linear - max(linear) OVER (PARTITION BY point)) AS w_logistic
        FROM leaves JOIN classes USING (code) JOIN points USING (point)),
    votes AS (
        SELECT *, w_boosted / sum(w_boosted) OVER (PARTITION BY point) AS p_boosted,
               w_logistic / sum(w_logistic) OVER (PARTITION BY point) AS p_logistic
        FROM weighted),
    winners AS (
        SELECT {feature_cols}, code AS predicted_id, class_name AS predicted,
               (p_boosted + p_forest + p_logistic) / 3 AS probability,
               p_boosted, p_forest, p_logistic,
               first(class_name) OVER (PARTITION BY point ORDER BY p_boosted DESC, code) AS boosted,
               first(class_name) OVER (PARTITION BY point ORDER BY p_forest DESC, code) AS forest,
               first(class_name) OVER (PARTITION BY point ORDER BY p_logistic DESC, code)
                   AS logistic
        FROM votes
        QUALIFY row_number() OVER (PARTITION BY point ORDER BY probability DESC, code) = 1)
    SELECT * FROM inputs JOIN winners USING ({feature_cols})
    """


_SCORED_ROWS = scored(TRAINING_ROWS, "trend_class", ("ret_3m", "ret_6m", "ret_12m"))

SAVED_MODEL_PROBABILITIES = f"""
SELECT price_id, security_id, predicted_id, predicted, probability, p_boosted, p_forest, p_logistic
FROM ({_SCORED_ROWS})
"""

CONFUSION_MATRIX = f"""
WITH names AS (SELECT unnest(class_names) FROM saved_models WHERE model_name = 'trend_class')
SELECT label, predicted, count(price_id) AS n_rows
FROM (FROM names AS truth(label), names AS guess(predicted))
LEFT JOIN ({_SCORED_ROWS}) USING (label, predicted)
GROUP BY label, predicted
"""

EVALUATE_SAVED_MODEL = f"""
WITH cells AS MATERIALIZED ({CONFUSION_MATRIX}),
diagonal AS (
    SELECT label AS item, n_rows AS n_right,
           sum(n_rows) OVER (PARTITION BY label)::BIGINT AS support,
           coalesce(n_rows / nullif(sum(n_rows) OVER (PARTITION BY predicted), 0), 0) AS p,
           coalesce(n_rows / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM cells QUALIFY label = predicted)
SELECT item, p AS precision_rate, r AS recall_rate, f1, support FROM diagonal
UNION ALL
SELECT 'accuracy', share, share, share, total
FROM (SELECT sum(support)::BIGINT AS total, sum(n_right) / greatest(total, 1) AS share
      FROM diagonal)
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM diagonal
UNION ALL
SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f1 * weight), sum(support)::BIGINT
FROM (SELECT *, support / greatest(sum(support) OVER (), 1) AS weight FROM diagonal)
"""

MEMBER_ACCURACY = f"""
SELECT voter, count(guess) AS n_rows, count(*) FILTER (guess = label) AS n_right,
       count(*) FILTER (guess = predicted) AS n_agree, n_right / greatest(n_rows, 1) AS accuracy
FROM (SELECT unnest(['boosted', 'forest', 'logistic', 'vote']) AS voter)
LEFT JOIN (SELECT label, predicted, unnest(['boosted', 'forest', 'logistic', 'vote']) AS voter,
                  unnest([boosted, forest, logistic, predicted]) AS guess
           FROM ({_SCORED_ROWS})) USING (voter)
GROUP BY voter
"""

ACCURACY_BY_SECTOR_YEAR = f"""
SELECT sector, year(trade_date)::INT AS trade_year, count(*) AS n_rows,
       count(*) FILTER (label = predicted) AS n_right, n_right / n_rows AS accuracy,
       list_max(map_values(histogram(label))) / n_rows AS majority_share
FROM ({_SCORED_ROWS})
GROUP BY sector, trade_year
"""

PROBABILITY_CALIBRATION = f"""
SELECT predicted, least(floor(probability * 10), 9)::INT AS band_no, count(*) AS n_rows,
       avg(probability) AS mean_probability, avg((label = predicted)::INT) AS accuracy
FROM ({_SCORED_ROWS})
GROUP BY predicted, band_no
"""
