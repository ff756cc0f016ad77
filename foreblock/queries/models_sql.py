"""Reference SQL for the queries in :mod:`foreblock.queries.models` that can be expressed in plain SQL."""

from foreblock.queries.inputs_sql import MATRIX

ENTITY_DOMAINS = f"""
WITH {MATRIX}, sizes AS (
    SELECT target_day, count(DISTINCT victim_id) AS victims, count(DISTINCT subnet) AS subnets FROM matrix GROUP BY ALL
)
SELECT target_day, 'victim' AS side, CAST(victim_id AS VARCHAR) AS entity, count(*) AS rated,
       min(subnets) - count(*) AS unrated
FROM matrix JOIN sizes USING (target_day) GROUP BY target_day, victim_id
UNION ALL
SELECT target_day, 'subnet', subnet, count(*), min(victims) - count(*)
FROM matrix JOIN sizes USING (target_day) GROUP BY target_day, subnet"""

FACTOR_MOMENTS = f"""
WITH {MATRIX}, rated AS (
    SELECT *, coalesce(features, CAST([0.1, 0.1, 0.1, 0.1, 0.1] AS DOUBLE[])) AS x, unnest([1, 2, 3, 4, 5]) AS i
    FROM matrix LEFT JOIN victim_factors USING (victim_id)
)
SELECT target_day, subnet, i, count(*) AS raters, round(sum(x[i] * x[1]), 9) AS g1, round(sum(x[i] * x[2]), 9) AS g2,
       round(sum(x[i] * x[3]), 9) AS g3, round(sum(x[i] * x[4]), 9) AS g4, round(sum(x[i] * x[5]), 9) AS g5,
       round(sum(score * x[i]), 9) AS rhs
FROM rated GROUP BY target_day, subnet, i"""

SCORE_FACTOR_PAIRS = """
SELECT *, CAST(row_number() OVER (PARTITION BY victim_id ORDER BY score DESC, subnet) AS INT) AS rank
FROM (SELECT victim_id, subnet, round(list_dot_product(v.features, s.features), 9) AS score
      FROM victim_factors v, subnet_factors s)
QUALIFY rank <= 2500"""
