"""Reference SQL for the queries in :mod:`foreblock.queries.logs`."""

from foreblock.queries.inputs_sql import (
    ATTACKS,
    CHECKED_LINES,
    FILED_RATINGS,
    RAW_RECORDS,
    TYPED_RECORDS,
    WINDOWS,
)

INGEST_ATTACK_LOGS = f"WITH {RAW_RECORDS} SELECT * FROM records"

QUARANTINE_LOG_LINES = f"""
WITH {CHECKED_LINES}
SELECT day_idx, line, reason, count(*) AS copies FROM checked_lines WHERE reason IS NOT NULL GROUP BY ALL"""

DAILY_FILE_AUDIT = f"""
WITH {CHECKED_LINES}
SELECT day_idx, count(line) AS total_lines,
       count(line) FILTER (reason IS DISTINCT FROM 'token_count') AS well_formed,
       count(line) FILTER (reason IS NULL) AS valid_lines,
       count(line) FILTER (reason IS NULL AND log_date < DATE '2024-02-24' + day_idx) AS late_lines,
       count(line) FILTER (reason IS NULL AND log_date > DATE '2024-02-24' + day_idx) AS early_lines,
       count(line) - count(DISTINCT line) AS repeated_lines
FROM (SELECT CAST(range AS INT) AS day_idx FROM range(1, 18)) LEFT JOIN checked_lines USING (day_idx)
GROUP BY day_idx"""

_DAILY_COUNTS = """
SELECT day_idx, count(DISTINCT attacker_ip) AS attackers, count(DISTINCT victim_id) AS victims,
       count(DISTINCT subnet) AS subnets
FROM records GROUP BY day_idx"""

CORPUS_TOTALS = f"""
WITH {RAW_RECORDS}
SELECT CAST(coalesce(sum(attackers), 0) AS BIGINT) AS attackers, CAST(coalesce(sum(victims), 0) AS BIGINT) AS victims,
       CAST(coalesce(sum(subnets), 0) AS BIGINT) AS subnets
FROM ({_DAILY_COUNTS})"""

DAILY_CARDINALITIES = f"WITH {TYPED_RECORDS} {_DAILY_COUNTS}"

LOAD_RATING_FILES = f"""
WITH {FILED_RATINGS}
SELECT target_day, victim_id, subnet, max(score) AS score, count(*) AS copies FROM filed_ratings GROUP BY ALL"""

MERGE_LOG_FEEDS = f"""
WITH {CHECKED_LINES}, {TYPED_RECORDS}
SELECT day_idx, log_date, victim_id, attacker_ip,
       count(*) FILTER (is_raw) AS raw_records, count(*) FILTER (NOT is_raw) AS typed_records
FROM (SELECT day_idx, log_date, victim_id, attacker_ip, true AS is_raw FROM checked_lines WHERE reason IS NULL
      UNION ALL SELECT day_idx, log_date, victim_id, attacker_ip, false FROM records)
GROUP BY ALL"""

UPSERT_PAIR_HISTORY = f"""
WITH {TYPED_RECORDS}
SELECT victim_id, subnet, min(log_date) AS first_date, max(log_date) AS last_date, count(DISTINCT day_idx) AS files,
       max(day_idx) AS last_file, count(*) AS records
FROM records GROUP BY ALL"""

SUBNET_ROLLUP = f"""
WITH {TYPED_RECORDS}
SELECT day_idx, subnet, count(*) AS records, count(DISTINCT attacker_ip) AS hosts, count(DISTINCT victim_id) AS victims
FROM records GROUP BY ALL"""

SUBNET_KEYS = f"""
WITH {TYPED_RECORDS}, parsed AS (
    SELECT subnet, [TRY_CAST(piece AS BIGINT) FOR piece IN string_split(subnet, '.')] AS octets,
           regexp_full_match(subnet, '[0-9]{{1,3}}([.][0-9]{{1,3}}){{2}}') AND list_max(octets) <= 255 AS is_ipv4
    FROM (SELECT DISTINCT subnet FROM records)
), keyed AS (
    SELECT subnet,
           CASE WHEN is_ipv4 THEN printf('1%03d%03d%03d', octets[1], octets[2], octets[3])::INT END AS subnet_key,
           CASE WHEN is_ipv4 THEN printf('%03d.%03d.%03d', octets[1], octets[2], octets[3]) END AS padded
    FROM parsed
)
SELECT *, CASE WHEN subnet_key IS NULL THEN 'not_ipv4'
               WHEN count(*) OVER (PARTITION BY subnet_key) > 1 THEN 'ambiguous' ELSE 'ok' END AS status
FROM keyed"""

DAILY_ATTACK_PAIRS = (
    f"WITH {TYPED_RECORDS} SELECT DISTINCT day_idx, victim_id, attacker_ip FROM records"
)

WINDOW_PRESENCE = f"WITH {TYPED_RECORDS}, {WINDOWS} SELECT * FROM presence"

WINDOW_ANCHORS = f"""
WITH {TYPED_RECORDS}, {WINDOWS}
SELECT target_day, log_date AS anchor_date, CAST(log_date - (DATE '2024-02-24' + target_day - 1) AS INT) AS shift_days,
       count(DISTINCT victim_id) AS anchor_victims
FROM presence WHERE age = 0 GROUP BY target_day, log_date"""

GROUND_TRUTH = f"WITH {TYPED_RECORDS}, {ATTACKS} SELECT * FROM attacks"

RECURRENCE_BY_HISTORY = f"""
WITH {TYPED_RECORDS}, histories AS (
    SELECT array_to_string([CAST(list_contains(files, target_day - back) AS INT) FOR back IN [5, 4, 3, 2, 1]], '')
               AS pattern,
           list_contains(files, target_day) AS attacked
    FROM (SELECT list(DISTINCT day_idx) AS files FROM records GROUP BY victim_id, subnet), target_days
)
SELECT pattern, count(*) AS cases, count(*) FILTER (attacked) AS recurred, recurred / cases AS rate
FROM histories WHERE pattern <> '00000' GROUP BY pattern"""

RETURN_GAPS = f"""
WITH {TYPED_RECORDS}, returns AS (
    SELECT victim_id, subnet,
           CAST(log_date - lag(log_date) OVER (PARTITION BY victim_id, subnet ORDER BY log_date) AS INT) AS gap_days
    FROM (SELECT DISTINCT victim_id, subnet, log_date FROM records)
)
SELECT gap_days, count(*) AS gaps, count(DISTINCT (victim_id, subnet)) AS pairs,
       sum(count(*)) OVER (ORDER BY gap_days) / sum(count(*)) OVER () AS cumulative_share
FROM returns WHERE gap_days IS NOT NULL GROUP BY gap_days"""

SUBNET_TURNOVER = f"""
WITH {TYPED_RECORDS}
SELECT first_day, day_idx, count(*) AS cohort_size, count(*) FILTER (list_contains(files, day_idx)) AS active,
       active / cohort_size AS active_share
FROM (SELECT min(day_idx) AS first_day, list(DISTINCT day_idx) AS files FROM records GROUP BY subnet)
JOIN (SELECT CAST(range AS INT) AS day_idx FROM range(1, 18)) ON day_idx >= first_day
GROUP BY first_day, day_idx"""

VICTIM_REPORTING_HEALTH = """
WITH reported AS (
    SELECT DISTINCT victim_id, unnest([0, day_idx, 18]) AS day_idx FROM attack_logs
), silences AS (
    SELECT victim_id, max(silence) AS longest_silence
    FROM (SELECT victim_id, day_idx - lag(day_idx) OVER (PARTITION BY victim_id ORDER BY day_idx) - 1 AS silence
          FROM reported)
    GROUP BY victim_id
)
SELECT victim_id, count(*) AS records,
       count(*) FILTER (log_date IS NULL OR attacker_ip IS NULL OR NOT contains(attacker_ip, '.')) AS unusable,
       count(*) FILTER (log_date < DATE '2024-02-24' + day_idx) AS late,
       count(*) FILTER (log_date > DATE '2024-02-24' + day_idx) AS early,
       count(DISTINCT day_idx) AS files, longest_silence
FROM attack_logs JOIN silences USING (victim_id) GROUP BY victim_id, longest_silence"""

EARLY_WARNING_SOURCES = f"""
WITH {TYPED_RECORDS}, met AS (
    SELECT victim_id, subnet, min(day_idx) - min(min(day_idx)) OVER (PARTITION BY subnet) AS days_behind
    FROM records GROUP BY victim_id, subnet
)
SELECT own.victim_id, count(DISTINCT own.subnet) AS subnets,
       count(DISTINCT own.subnet) FILTER (own.days_behind = 0) AS discovered,
       count(warned.victim_id) AS warnings, avg(warned.days_behind) AS mean_lead_days
FROM met own LEFT JOIN met warned ON warned.subnet = own.subnet AND own.days_behind = 0 AND warned.days_behind > 0
GROUP BY own.victim_id"""

SERVICE_TRENDS = f"""
WITH {RAW_RECORDS}, aimed AS (
    SELECT day_idx, victim_id, attacker_ip, split_part(line, ',', 9)[2:-2] AS protocol,
           split_part(line, ',', 8)[2:-2] AS target_port
    FROM checked_lines WHERE reason IS NULL
)
SELECT target_day AS day_idx, protocol, target_port,
       count(DISTINCT attacker_ip) FILTER (a.day_idx = target_day) AS sources,
       count(DISTINCT victim_id) FILTER (a.day_idx = target_day) AS victims,
       count(DISTINCT attacker_ip) - count(DISTINCT attacker_ip) FILTER (a.day_idx < target_day) AS new_sources,
       count(DISTINCT (a.day_idx, attacker_ip)) FILTER (a.day_idx < target_day) / 5 AS baseline,
       sources / nullif(baseline, 0) AS trend
FROM aimed a JOIN target_days ON a.day_idx BETWEEN target_day - 5 AND target_day
GROUP BY target_day, protocol, target_port"""
