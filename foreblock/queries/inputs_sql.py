"""Common table expressions shared by the reference SQL queries (DuckDB dialect).

The queries favor clarity over scalability and are written independently of the Spark code they validate.
"""

SUBNET_OF_ADDRESS = "regexp_replace(attacker_ip, '[.][^.]*$', '')"

TARGET_DAYS = (
    "target_days AS (SELECT CAST(range AS INT) AS target_day FROM range(6, 18))"
)

CHECKED_LINES = """
tokenized AS (
    SELECT day_idx, line, string_split(rtrim(line, ','), ',') AS tokens FROM log_lines
), unquoted AS (
    SELECT *, [substr(token, 2, greatest(length(token) - 2, 0)) FOR token IN tokens] AS fields FROM tokenized
), checked_lines AS (
    SELECT day_idx, line, TRY_CAST(fields[1] AS DATE) AS log_date, TRY_CAST(fields[3] AS BIGINT) AS victim_id,
           fields[5] AS attacker_ip,
           CASE WHEN len(tokens) <> 12 THEN 'token_count'
                WHEN list_min([length(token) FOR token IN tokens]) < 2 THEN 'short_token'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR fields[1] LIKE '0000%'
                     OR log_date IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(fields[3], '[+-]?[0-9]+') OR victim_id IS NULL THEN 'bad_victim'
                WHEN NOT contains(attacker_ip, '.') THEN 'bad_address' END AS reason
    FROM unquoted
)"""

RAW_RECORDS = f"""{CHECKED_LINES}, records AS (
    SELECT day_idx, log_date, victim_id, attacker_ip, {SUBNET_OF_ADDRESS} AS subnet
    FROM checked_lines WHERE reason IS NULL
), {TARGET_DAYS}"""

TYPED_RECORDS = f"""
records AS (
    SELECT *, {SUBNET_OF_ADDRESS} AS subnet FROM attack_logs
    WHERE log_date IS NOT NULL AND victim_id IS NOT NULL AND contains(attacker_ip, '.')
), {TARGET_DAYS}"""

WINDOWS = """
windowed AS (
    SELECT * FROM records JOIN target_days ON day_idx BETWEEN target_day - 5 AND target_day - 1
), presence AS (
    SELECT DISTINCT target_day, victim_id, subnet, log_date,
           CAST(max(log_date) OVER (PARTITION BY target_day) - log_date AS INT) AS age
    FROM windowed
), linear_lists AS (
    SELECT target_day, victim_id, subnet, CAST(sum(5 - age) AS BIGINT) AS score,
           (row_number() OVER (PARTITION BY target_day, victim_id ORDER BY sum(5 - age) DESC, subnet))::INT AS rank
    FROM presence GROUP BY target_day, victim_id, subnet
)"""

# Requires an "alphas" table. Terms are summed from the newest date to the oldest.
EWMA_LISTS = """
ewma_scores AS (
    SELECT alpha, target_day, victim_id, subnet,
           list_reduce(list(alpha * pow(1 - alpha, age) ORDER BY age), lambda total, term: total + term) AS score
    FROM presence, alphas GROUP BY alpha, target_day, victim_id, subnet
), ewma_lists AS (
    SELECT *,
           (row_number() OVER (PARTITION BY alpha, target_day, victim_id ORDER BY score DESC, subnet))::INT AS rank
    FROM ewma_scores
)"""

STANDARD_ALPHAS = (
    "alphas AS (SELECT CAST(range AS DOUBLE) / 100 AS alpha FROM range(60, 100, 5))"
)

ATTACKS = """
attacks AS (
    SELECT DISTINCT day_idx AS target_day, victim_id, attacker_ip, log_date, subnet
    FROM records WHERE day_idx BETWEEN 6 AND 17
), volumes AS (
    SELECT target_day, count(subnet) AS true_attacks,
           count(DISTINCT (victim_id, subnet, log_date)) FILTER (subnet IS NOT NULL) AS true_subnet_attacks
    FROM target_days LEFT JOIN attacks USING (target_day) GROUP BY target_day
), truth AS (
    SELECT target_day, victim_id, subnet, count(*) AS blocked FROM attacks GROUP BY ALL
)"""

ENTRIES = """
entries AS (
    SELECT experiment, target_day, victim_id, subnet, max(score) AS score FROM list_entries
    WHERE victim_id IS NOT NULL AND subnet IS NOT NULL GROUP BY ALL
), ranked_entries AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY experiment, target_day, victim_id
                                      ORDER BY score DESC NULLS LAST, subnet) AS INT) AS rank
    FROM entries
), experiments AS (SELECT DISTINCT experiment FROM list_entries)"""

FILED_RATINGS = """
filed_ratings AS (
    SELECT target_day, TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS victim_id, split_part(line, ',', 2) AS subnet,
           TRY_CAST(split_part(line, ',', 3) AS DOUBLE) AS score
    FROM rating_lines
    WHERE regexp_full_match(line, '[+-]?[0-9]+,[^,]*,[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
      AND victim_id IS NOT NULL AND isfinite(score)
)"""

MATRIX = "matrix AS (SELECT target_day, victim_id, subnet, max(score) AS score FROM ratings GROUP BY ALL)"

HIT_COUNT = "CAST(coalesce(sum(blocked), 0) AS BIGINT) AS hit_count"
