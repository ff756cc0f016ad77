"""SQL equivalents of the reports in :mod:`foreblock.queries.graph`. They compare all pairs, so use small tables."""

from foreblock.queries.inputs_sql import MATRIX, TYPED_RECORDS

_EDGES = f"""{TYPED_RECORDS}, edges AS MATERIALIZED (
    SELECT victim_id, subnet, count(*) OVER (PARTITION BY victim_id) AS subnets,
           count(*) OVER (PARTITION BY subnet) AS victims
    FROM records GROUP BY victim_id, subnet
)"""

SIMILAR_VICTIM_PAIRS = f"""
WITH {_EDGES}
SELECT a.victim_id, b.victim_id AS neighbor_id, count(*) AS shared,
       shared / (min(a.subnets) + min(b.subnets) - shared) AS similarity
FROM edges a JOIN edges b ON a.subnet = b.subnet AND a.victim_id <> b.victim_id
GROUP BY a.victim_id, b.victim_id HAVING shared >= 3 AND similarity >= 0.2"""

SIMILAR_VICTIMS = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY victim_id ORDER BY similarity DESC, neighbor_id) AS INT) AS rank
FROM ({SIMILAR_VICTIM_PAIRS}) QUALIFY rank <= 5"""

_DAILY_NEIGHBORS = f"""{MATRIX}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY target_day, victim_id) AS size FROM matrix
), alike AS (
    SELECT target_day, a.victim_id, b.victim_id AS neighbor_id,
           count(*) / (min(a.size) + min(b.size) - count(*)) AS similarity
    FROM sized a JOIN sized b USING (target_day, subnet) WHERE a.victim_id <> b.victim_id
    GROUP BY target_day, a.victim_id, b.victim_id HAVING count(*) >= 3 AND similarity >= 0.2
), neighbors AS MATERIALIZED (
    SELECT * FROM alike
    QUALIFY row_number() OVER (PARTITION BY target_day, victim_id ORDER BY similarity DESC, neighbor_id) <= 5
)"""

NEIGHBOR_BLACKLISTS = f"""
WITH {_DAILY_NEIGHBORS}, candidates AS (
    SELECT n.target_day, n.victim_id, subnet, count(*) AS supporters, round(sum(similarity * score), 9) AS score
    FROM neighbors n JOIN matrix m ON m.target_day = n.target_day AND m.victim_id = neighbor_id GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY target_day, victim_id ORDER BY score DESC, subnet) AS INT) AS rank
FROM candidates ANTI JOIN matrix USING (target_day, victim_id, subnet) QUALIFY rank <= 10"""

RELEVANCE_BLACKLISTS = f"""
WITH RECURSIVE {_DAILY_NEIGHBORS}, spread AS (
    SELECT 0 AS hops, target_day, victim_id, subnet, CAST(1 AS DOUBLE) AS gain FROM matrix
    UNION ALL
    SELECT hops + 1, n.target_day, n.victim_id, subnet, sum(gain) / 8
    FROM neighbors n JOIN spread s ON s.target_day = n.target_day AND s.victim_id = neighbor_id
    WHERE hops < 6 GROUP BY hops, n.target_day, n.victim_id, subnet
)
SELECT *, CAST(row_number() OVER (PARTITION BY target_day, victim_id ORDER BY relevance DESC, subnet) AS INT) AS rank
FROM (SELECT target_day, victim_id, subnet, sum(gain) AS relevance, min(hops) = 0 AS rated FROM spread GROUP BY ALL)
QUALIFY rank <= 50"""

_RELATED = f"""{_EDGES}, related AS MATERIALIZED (
    SELECT a.subnet AS subnet_a, b.subnet AS subnet_b, count(*) AS shared,
           shared / (min(a.victims) + min(b.victims) - shared) AS similarity
    FROM edges a JOIN edges b ON a.victim_id = b.victim_id AND a.subnet < b.subnet
    WHERE a.victims >= 5 AND b.victims >= 5
    GROUP BY a.subnet, b.subnet HAVING shared >= 5 AND similarity >= 0.6
)"""

RELATED_SUBNETS = f"WITH {_RELATED} SELECT * FROM related"

CAMPAIGN_COMPONENTS = f"""
WITH RECURSIVE {_RELATED}, links AS (
    SELECT subnet_a AS here, subnet_b AS there FROM related UNION ALL SELECT subnet_b, subnet_a FROM related
), reached AS (
    SELECT here AS subnet, here FROM links UNION SELECT subnet, there FROM reached JOIN links USING (here)
), members AS (
    SELECT subnet, min(here) AS campaign FROM reached GROUP BY subnet
)
SELECT * FROM members JOIN (
    SELECT campaign, count(DISTINCT subnet) AS campaign_subnets, count(DISTINCT victim_id) AS campaign_victims
    FROM members JOIN edges USING (subnet) GROUP BY campaign
) USING (campaign)"""

SUBNET_THREAT_RANK = f"""
WITH RECURSIVE {_EDGES}, arcs AS MATERIALIZED (
    SELECT 'v' || victim_id AS node, 's' || subnet AS neighbor, subnets AS degree FROM edges
    UNION ALL SELECT 's' || subnet, 'v' || victim_id, victims FROM edges
), ranks AS (
    SELECT 0 AS step, node, count(*) OVER () AS nodes, 1 / count(*) OVER () AS threat FROM arcs GROUP BY node
    UNION ALL
    SELECT step + 1, neighbor, nodes, 0.15 / nodes + 0.85 * sum(threat / degree)
    FROM ranks JOIN arcs USING (node) WHERE step < 20 GROUP BY step, neighbor, nodes
)
SELECT subnet, victims, threat
FROM (SELECT DISTINCT subnet, victims FROM edges) JOIN ranks ON node = 's' || subnet AND step = 20"""

RATING_MATRIX_CORE = f"""
WITH RECURSIVE {MATRIX}, trimmed AS (
    SELECT *, false AS settled FROM matrix
    UNION ALL
    SELECT target_day, victim_id, subnet, score, bool_and(stays) OVER (PARTITION BY target_day)
    FROM (SELECT *, count(*) OVER (PARTITION BY target_day, victim_id) >= 5
                    AND count(*) OVER (PARTITION BY target_day, subnet) >= 5 AS stays
          FROM trimmed WHERE NOT settled)
    QUALIFY stays
)
SELECT * EXCLUDE (settled) FROM trimmed WHERE settled"""
