"""Reference batch SQL for the final results of the streaming jobs in :mod:`foreblock.queries.live`."""

from foreblock.queries.inputs_sql import ATTACKS, ENTRIES, RAW_RECORDS, TYPED_RECORDS

STREAM_INGEST_LOGS = f"WITH {RAW_RECORDS} SELECT * FROM records"

STREAM_DAILY_PRESENCE = (
    f"WITH {TYPED_RECORDS} SELECT DISTINCT victim_id, subnet, log_date FROM records"
)

STREAM_DAILY_CARDINALITIES = f"""
WITH {TYPED_RECORDS}
SELECT log_date, count(*) AS records, count(DISTINCT attacker_ip) AS attackers, count(DISTINCT victim_id) AS victims,
       count(DISTINCT subnet) AS subnets
FROM records GROUP BY log_date"""

STREAM_HIT_COUNTS = f"""
WITH {TYPED_RECORDS}, {ATTACKS}, {ENTRIES}
SELECT experiment, target_day, victim_id, count(*) AS hit_count, count(DISTINCT subnet) AS used_entries
FROM attacks JOIN entries USING (target_day, victim_id, subnet) GROUP BY ALL"""

STREAM_LINEAR_BLACKLISTS = f"""
WITH {TYPED_RECORDS}, presence AS (
    SELECT DISTINCT target_day, victim_id, subnet, max(log_date) OVER () - log_date AS age
    FROM records JOIN (SELECT max(day_idx) + 1 AS target_day FROM records) ON day_idx >= target_day - 5
)
SELECT *, CAST(row_number() OVER (PARTITION BY victim_id ORDER BY score DESC, subnet) AS INT) AS rank
FROM (SELECT target_day, victim_id, subnet, CAST(sum(5 - age) AS BIGINT) AS score FROM presence GROUP BY ALL)
QUALIFY rank <= 2000"""

STREAM_EWMA_SCORES = f"""
WITH {TYPED_RECORDS}
SELECT victim_id, subnet, last_date, count(*) AS active_dates, sum(0.9 * pow(0.1, last_date - log_date)) AS score
FROM (SELECT DISTINCT victim_id, subnet, log_date, max(log_date) OVER (PARTITION BY victim_id, subnet) AS last_date
      FROM records)
GROUP BY victim_id, subnet, last_date"""

STREAM_SCAN_ALERTS = f"""
WITH {TYPED_RECORDS}
SELECT subnet, date_trunc('hour', seen_at) AS hour_start, count(DISTINCT victim_id) AS victims,
       count(DISTINCT attacker_ip) AS hosts, min(seen_at) AS first_seen
FROM records WHERE seen_at IS NOT NULL GROUP BY subnet, hour_start HAVING victims >= 5"""

STREAM_ATTACK_SESSIONS = f"""
WITH {TYPED_RECORDS}, pauses AS (
    SELECT *,
           seen_at > lag(seen_at) OVER (PARTITION BY victim_id, subnet ORDER BY seen_at) + INTERVAL 30 MINUTE AS opens
    FROM records WHERE seen_at IS NOT NULL
)
SELECT victim_id, subnet, min(seen_at) AS started, max(seen_at) AS ended, count(*) AS records,
       count(DISTINCT attacker_ip) AS hosts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY victim_id, subnet ORDER BY seen_at) AS spell FROM pauses)
GROUP BY victim_id, subnet, spell"""
