"""SQL equivalents of the reports in :mod:`foreblock.queries.blacklists`."""

from foreblock.queries.inputs_sql import (
    ENTRIES,
    EWMA_LISTS,
    RAW_RECORDS,
    STANDARD_ALPHAS,
    TARGET_DAYS,
    TYPED_RECORDS,
    WINDOWS,
)

EWMA_BLACKLISTS = f"""
WITH {RAW_RECORDS}, {WINDOWS}, {STANDARD_ALPHAS}, {EWMA_LISTS}
SELECT printf('ex_ts_alp_%.2f_2000', alpha) AS experiment, * FROM ewma_lists WHERE rank <= 2000"""

LINEAR_BLACKLISTS = f"WITH {RAW_RECORDS}, {WINDOWS} SELECT 'ex_ots_all' AS experiment, * FROM linear_lists"

DAILY_BLACKLIST_REFRESH = f"""
WITH {TYPED_RECORDS}, presence AS (
    SELECT DISTINCT 18 AS target_day, victim_id, subnet, max(log_date) OVER () - log_date AS age
    FROM records WHERE day_idx BETWEEN 13 AND 17
), alphas AS (SELECT CAST(0.9 AS DOUBLE) AS alpha), {EWMA_LISTS}
SELECT * EXCLUDE (alpha) FROM ewma_lists WHERE rank <= 2000"""

LATE_RECORD_BACKFILL = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, punctual AS (
    SELECT DISTINCT target_day, victim_id, subnet, max(log_date) OVER (PARTITION BY target_day) - log_date AS age
    FROM windowed WHERE log_date >= DATE '2024-02-24' + day_idx
)
SELECT target_day, victim_id, subnet, old_score, score AS new_score
FROM linear_lists
LEFT JOIN (SELECT target_day, victim_id, subnet, CAST(sum(5 - age) AS BIGINT) AS old_score FROM punctual GROUP BY ALL)
    USING (target_day, victim_id, subnet)
WHERE old_score IS DISTINCT FROM score"""

GLOBAL_WORST_OFFENDERS = f"""
WITH {TYPED_RECORDS}, {WINDOWS}
SELECT *, (row_number() OVER (PARTITION BY target_day ORDER BY victims DESC, victim_days DESC, subnet))::INT AS rank
FROM (SELECT target_day, subnet, count(DISTINCT victim_id) AS victims, count(*) AS victim_days
      FROM presence GROUP BY ALL)
QUALIFY rank <= 2000"""

PADDED_BLACKLISTS = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, common AS (
    SELECT target_day, subnet, count(*) AS score FROM linear_lists GROUP BY target_day, subnet
), quiet AS (
    SELECT DISTINCT target_day, victim_id FROM records JOIN target_days ON day_idx < target_day
    EXCEPT SELECT target_day, victim_id FROM linear_lists WHERE rank = 10
), offers AS (
    SELECT target_day, victim_id, subnet, 'own' AS origin, score FROM linear_lists
    UNION ALL
    SELECT target_day, victim_id, subnet, 'global', score
    FROM quiet JOIN common USING (target_day) ANTI JOIN linear_lists USING (target_day, victim_id, subnet)
)
SELECT target_day, victim_id, subnet, origin,
       (row_number() OVER (PARTITION BY target_day, victim_id ORDER BY origin DESC, score DESC, subnet))::INT AS rank
FROM offers QUALIFY rank <= 10"""

TOP_K_BLACKLIST = f"WITH {ENTRIES} SELECT * FROM ranked_entries WHERE rank <= 10"

MATRIX_STATS = f"""
WITH {ENTRIES}, {TARGET_DAYS}
SELECT experiment, target_day, count(DISTINCT subnet) AS num_attackers, count(DISTINCT victim_id) AS num_victims,
       count(subnet) AS num_ratings, num_attackers * num_victims AS matrix_size,
       num_ratings / nullif(matrix_size, 0) AS density
FROM (SELECT * FROM experiments, target_days) LEFT JOIN entries USING (experiment, target_day)
GROUP BY experiment, target_day"""

REPUBLISH_LIST_DAY = f"""
WITH {ENTRIES}
SELECT * EXCLUDE (rank) FROM ranked_entries
QUALIFY rank <= 10 OR target_day < max(target_day) OVER (PARTITION BY experiment)"""

LISTING_HISTORY = f"""
WITH {ENTRIES}
SELECT experiment, victim_id, subnet, min(target_day) AS first_day, max(target_day) AS last_day,
       max(target_day) = max(max(target_day)) OVER (PARTITION BY experiment) AS is_current
FROM (SELECT *, target_day - row_number() OVER (PARTITION BY experiment, victim_id, subnet ORDER BY target_day) AS spell
      FROM entries)
GROUP BY experiment, victim_id, subnet, spell"""

FUSED_BLACKLISTS = f"""
WITH {ENTRIES}
SELECT *, CAST(row_number() OVER (PARTITION BY target_day, victim_id ORDER BY points DESC, subnet) AS INT) AS rank
FROM (SELECT target_day, victim_id, subnet, CAST(sum(greatest(21 - rank, 1)) AS BIGINT) AS points, count(*) AS sources
      FROM ranked_entries GROUP BY ALL)
QUALIFY rank <= 10"""

FIREWALL_DELTAS = f"""
WITH {ENTRIES}, deliveries AS (
    SELECT experiment, target_day, lead(target_day) OVER (PARTITION BY experiment ORDER BY target_day) AS next_day
    FROM entries GROUP BY experiment, target_day
), newer AS (
    SELECT experiment, target_day, victim_id, subnet FROM entries
), older AS (
    SELECT experiment, next_day AS target_day, victim_id, subnet
    FROM entries JOIN deliveries USING (experiment, target_day) WHERE next_day IS NOT NULL
)
SELECT *, 'add' AS action FROM (FROM newer EXCEPT FROM older)
UNION ALL SELECT *, 'remove' FROM (FROM older EXCEPT FROM newer)"""

LIST_OVERLAP = f"""
WITH {ENTRIES}, sizes AS (
    SELECT target_day, experiment, count(*) AS size FROM entries GROUP BY ALL
), common AS (
    SELECT target_day, a.experiment AS experiment_a, b.experiment AS experiment_b, count(*) AS both_list
    FROM entries a JOIN entries b USING (target_day, victim_id, subnet) GROUP BY ALL
), compared AS (
    SELECT target_day, a.experiment AS experiment_a, b.experiment AS experiment_b,
           a.size AS entries_a, b.size AS entries_b
    FROM sizes a JOIN sizes b USING (target_day) WHERE a.experiment < b.experiment
)
SELECT compared.*, coalesce(both_list, 0) AS shared, shared / (entries_a + entries_b - shared) AS similarity
FROM compared LEFT JOIN common USING (target_day, experiment_a, experiment_b)"""

_SUBNET_NUMBERS = """
parsed AS (
    SELECT *, [TRY_CAST(piece AS BIGINT) FOR piece IN string_split(subnet, '.')] AS octets FROM list_entries
    WHERE victim_id IS NOT NULL AND regexp_full_match(subnet, '[0-9]{1,3}([.][0-9]{1,3}){2}')
), numbers AS (
    SELECT DISTINCT experiment, target_day, victim_id, octets[1] * 65536 + octets[2] * 256 + octets[3] AS n
    FROM parsed WHERE list_max(octets) <= 255
)"""

LIST_ADDRESS_RANGES = f"""
WITH {_SUBNET_NUMBERS}
SELECT experiment, target_day, victim_id,
       printf('%03d.%03d.%03d', min(n) // 65536, min(n) // 256 % 256, min(n) % 256) AS first_subnet,
       printf('%03d.%03d.%03d', max(n) // 65536, max(n) // 256 % 256, max(n) % 256) AS last_subnet, count(*) AS subnets
FROM (SELECT *, n - row_number() OVER (PARTITION BY experiment, target_day, victim_id ORDER BY n) AS run FROM numbers)
GROUP BY experiment, target_day, victim_id, run"""

LIST_CIDR_BLOCKS = f"""
WITH {_SUBNET_NUMBERS}, complete_blocks AS (
    SELECT *, range AS level FROM numbers, range(25)
    QUALIFY count(*) OVER (PARTITION BY experiment, target_day, victim_id, level, n >> level) = 1 << level
), widest AS (
    SELECT experiment, target_day, victim_id, max(level) AS level, n >> max(level) << max(level) AS low
    FROM complete_blocks GROUP BY experiment, target_day, victim_id, n
)
SELECT experiment, target_day, victim_id,
       printf('%d.%d.%d.0/%d', low // 65536, low // 256 % 256, low % 256, 24 - level) AS cidr, count(*) AS subnets
FROM widest GROUP BY ALL"""
