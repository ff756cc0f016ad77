"""SQL equivalents of the reports in :mod:`foreblock.queries.backtests`."""

from foreblock.queries.inputs_sql import (
    ATTACKS,
    ENTRIES,
    EWMA_LISTS,
    FILED_RATINGS,
    HIT_COUNT,
    RAW_RECORDS,
    STANDARD_ALPHAS,
    TYPED_RECORDS,
    WINDOWS,
)

EWMA_BACKTEST = f"""
WITH {RAW_RECORDS}, {WINDOWS}, {ATTACKS}, {STANDARD_ALPHAS}, {EWMA_LISTS}
SELECT printf('ex_ts_alp_%.2f_2000', alpha) AS experiment, alpha, target_day, true_attacks,
       count(subnet) AS predictions, {HIT_COUNT}
FROM (FROM alphas, volumes) LEFT JOIN (FROM ewma_lists WHERE rank <= 2000) USING (alpha, target_day)
LEFT JOIN truth USING (target_day, victim_id, subnet)
GROUP BY alpha, target_day, true_attacks"""

LINEAR_BACKTEST = f"""
WITH {RAW_RECORDS}, {WINDOWS}, {ATTACKS}
SELECT 'ex_ots_2000' AS experiment, target_day, true_attacks, true_subnet_attacks, count(subnet) AS predictions,
       {HIT_COUNT}
FROM volumes LEFT JOIN (FROM linear_lists WHERE rank <= 2000) USING (target_day)
LEFT JOIN truth USING (target_day, victim_id, subnet)
GROUP BY target_day, true_attacks, true_subnet_attacks"""

STORED_LIST_BACKTEST = f"""
WITH {RAW_RECORDS}, {ATTACKS}, {FILED_RATINGS}
SELECT target_day, true_attacks, true_subnet_attacks, count(subnet) AS predictions, {HIT_COUNT}
FROM volumes LEFT JOIN (SELECT DISTINCT target_day, victim_id, subnet FROM filed_ratings) USING (target_day)
LEFT JOIN truth USING (target_day, victim_id, subnet)
GROUP BY target_day, true_attacks, true_subnet_attacks"""

LIST_PRECISION_RECALL = f"""
WITH {TYPED_RECORDS}, {ATTACKS}, {ENTRIES}
SELECT experiment, target_day, true_attacks, count(subnet) AS predictions, count(blocked) AS used_entries, {HIT_COUNT},
       used_entries / nullif(predictions, 0) AS list_precision, hit_count / nullif(true_attacks, 0) AS list_recall
FROM (FROM experiments, volumes) LEFT JOIN entries USING (experiment, target_day)
LEFT JOIN truth USING (target_day, victim_id, subnet)
GROUP BY experiment, target_day, true_attacks"""

EXPORT_HIT_SERIES = (
    f"SELECT experiment, target_day, hit_count FROM ({LIST_PRECISION_RECALL})"
)

BLACKLIST_HITS = f"""
WITH {TYPED_RECORDS}, {ATTACKS}, {ENTRIES}
SELECT experiment, attacks.*, score FROM attacks JOIN entries USING (target_day, victim_id, subnet)"""

VICTIM_HIT_RATES = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, {ATTACKS}
SELECT victim_id, count(*) AS attacks, count(rank) AS hits, count(rank) / count(*) AS hit_rate,
       count(DISTINCT target_day) AS days_attacked,
       count(DISTINCT target_day) - count(DISTINCT target_day) FILTER (rank IS NOT NULL) AS days_unprotected
FROM attacks LEFT JOIN (FROM linear_lists WHERE rank <= 2000) USING (target_day, victim_id, subnet)
GROUP BY victim_id"""

HITS_BY_LIST_LENGTH = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, {ATTACKS}, lengths AS (SELECT unnest([1, 5, 10, 50, 100, 500, 2000]) AS k)
SELECT k, target_day, count(subnet) AS predictions, {HIT_COUNT}
FROM (FROM lengths, target_days) LEFT JOIN (FROM linear_lists JOIN lengths ON rank <= k) USING (k, target_day)
LEFT JOIN truth USING (target_day, victim_id, subnet)
GROUP BY k, target_day"""

WINDOW_LENGTH_SWEEP = f"""
WITH {TYPED_RECORDS}, {ATTACKS}, runs AS (
    SELECT CAST(range AS INT) AS window_days, target_day FROM range(1, 8), target_days WHERE target_day >= 8
), presence AS (
    SELECT DISTINCT window_days, target_day, victim_id, subnet,
           max(log_date) OVER (PARTITION BY window_days, target_day) - log_date AS age
    FROM records JOIN runs ON day_idx BETWEEN target_day - window_days AND target_day - 1
), lists AS (
    SELECT window_days, target_day, victim_id, subnet FROM presence GROUP BY window_days, target_day, victim_id, subnet
    QUALIFY row_number() OVER (PARTITION BY window_days, target_day, victim_id
                               ORDER BY sum(window_days - age) DESC, subnet) <= 2000
)
SELECT window_days, target_day, count(subnet) AS predictions, {HIT_COUNT}
FROM runs LEFT JOIN lists USING (window_days, target_day) LEFT JOIN truth USING (target_day, victim_id, subnet)
GROUP BY window_days, target_day"""

ALPHA_SWEEP = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, {ATTACKS}, alphas AS (
    SELECT CAST(range AS INT) AS alpha_pct, CAST(range AS DOUBLE) / 100 AS alpha FROM range(10, 100, 10)
), {EWMA_LISTS}
SELECT alpha_pct, target_day, {HIT_COUNT}
FROM (FROM alphas, target_days) LEFT JOIN (FROM ewma_lists WHERE rank <= 10) USING (alpha, target_day)
LEFT JOIN truth USING (target_day, victim_id, subnet)
GROUP BY alpha_pct, target_day"""

PREFIX_LENGTH_BACKTEST = f"""
WITH {TYPED_RECORDS}, sizes AS (SELECT unnest([16, 24, 32]) AS prefix_bits), blocks AS (
    SELECT DISTINCT prefix_bits, day_idx, victim_id, attacker_ip, log_date,
           CASE prefix_bits WHEN 32 THEN attacker_ip WHEN 24 THEN subnet
                            ELSE regexp_replace(subnet, '[.][^.]*$', '') END AS block
    FROM records, sizes
), presence AS (
    SELECT DISTINCT prefix_bits, target_day, victim_id, block,
           max(log_date) OVER (PARTITION BY target_day) - log_date AS age
    FROM blocks JOIN target_days ON day_idx BETWEEN target_day - 5 AND target_day - 1
), lists AS (
    SELECT prefix_bits, target_day, victim_id, block FROM presence GROUP BY prefix_bits, target_day, victim_id, block
    QUALIFY row_number() OVER (PARTITION BY prefix_bits, target_day, victim_id
                               ORDER BY sum(5 - age) DESC, block) <= 2000
), truth AS (
    SELECT prefix_bits, day_idx AS target_day, victim_id, block, count(*) AS blocked FROM blocks GROUP BY ALL
)
SELECT prefix_bits, target_day, count(block) AS predictions, {HIT_COUNT}
FROM (FROM sizes, target_days) LEFT JOIN lists USING (prefix_bits, target_day)
LEFT JOIN truth USING (prefix_bits, target_day, victim_id, block)
GROUP BY prefix_bits, target_day"""

BASELINE_BACKTEST = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, {ATTACKS}, local_lists AS (
    SELECT target_day, victim_id, subnet FROM windowed GROUP BY target_day, victim_id, subnet
    QUALIFY row_number() OVER (PARTITION BY target_day, victim_id
                               ORDER BY count(DISTINCT (attacker_ip, log_date)) DESC, subnet) <= 10
), global_list AS (
    SELECT target_day, subnet FROM windowed GROUP BY target_day, subnet
    QUALIFY row_number() OVER (PARTITION BY target_day ORDER BY count(DISTINCT victim_id) DESC, subnet) <= 10
), hits AS (
    SELECT 'local' AS model, target_day, blocked FROM truth JOIN local_lists USING (target_day, victim_id, subnet)
    UNION ALL SELECT 'global', target_day, blocked FROM truth JOIN global_list USING (target_day, subnet)
)
SELECT model, target_day, true_attacks, {HIT_COUNT}
FROM (SELECT unnest(['local', 'global']) AS model, * FROM volumes) LEFT JOIN hits USING (model, target_day)
GROUP BY model, target_day, true_attacks"""

MISS_BREAKDOWN = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, {ATTACKS}
SELECT target_day,
       CASE WHEN rank <= 10 THEN 'hit' WHEN rank > 10 THEN 'cut' WHEN known_victim IS NULL THEN 'new_victim'
            WHEN known_subnet THEN 'seen_elsewhere' ELSE 'new_subnet' END AS outcome,
       count(*) AS attacks
FROM attacks LEFT JOIN linear_lists USING (target_day, victim_id, subnet)
LEFT JOIN (SELECT DISTINCT target_day, victim_id, true AS known_victim FROM presence) USING (target_day, victim_id)
LEFT JOIN (SELECT DISTINCT target_day, subnet, true AS known_subnet FROM presence) USING (target_day, subnet)
GROUP BY ALL"""

STALE_LIST_BACKTEST = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, {ATTACKS}, uses AS (
    SELECT made.target_day, CAST(range AS INT) AS delay, victim_id, subnet
    FROM (FROM target_days, range(7) WHERE target_day + range <= 17) made
    LEFT JOIN attacks ON attacks.target_day = made.target_day + range
)
SELECT target_day, delay, count(subnet) AS true_attacks, count(rank) AS hit_count
FROM uses LEFT JOIN (FROM linear_lists WHERE rank <= 2000) USING (target_day, victim_id, subnet)
GROUP BY target_day, delay"""

TUNED_ALPHA_PER_VICTIM = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, {ATTACKS},
alphas AS (SELECT CAST(unnest([0.1, 0.2, 0.3, 0.4, 0.9]) AS DOUBLE) AS alpha), {EWMA_LISTS}, hits AS (
    SELECT * FROM attacks JOIN ewma_lists USING (target_day, victim_id, subnet) WHERE rank <= 10
), trials AS (
    SELECT victim_id, alpha, count(*) FILTER (target_day <= 13) AS train_hits,
           count(*) FILTER (target_day >= 14) AS test_hits
    FROM (FROM (SELECT DISTINCT victim_id FROM records), alphas) LEFT JOIN hits USING (victim_id, alpha) GROUP BY ALL
)
SELECT *, max(test_hits) FILTER (alpha = 0.9) OVER (PARTITION BY victim_id) AS default_hits
FROM trials QUALIFY row_number() OVER (PARTITION BY victim_id ORDER BY train_hits DESC, alpha DESC) = 1"""

CLOCK_GUARD_BACKTEST = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, {ATTACKS}, policies AS (SELECT unnest(['trusting', 'guarded']) AS policy), dates AS (
    SELECT DISTINCT policy, target_day, victim_id, subnet,
           max(log_date) OVER (PARTITION BY policy, target_day) - log_date AS age
    FROM windowed JOIN policies ON policy = 'trusting' OR DATE '2024-02-24' + day_idx - log_date BETWEEN 0 AND 4
), lists AS (
    SELECT policy, target_day, victim_id, subnet FROM dates GROUP BY policy, target_day, victim_id, subnet
    QUALIFY row_number() OVER (PARTITION BY policy, target_day, victim_id ORDER BY sum(5 - age) DESC, subnet) <= 10
)
SELECT policy, target_day, count(subnet) AS predictions, count(blocked) AS used_entries, {HIT_COUNT}
FROM (FROM policies, target_days) LEFT JOIN lists USING (policy, target_day)
LEFT JOIN truth USING (target_day, victim_id, subnet)
GROUP BY policy, target_day"""

EXPERIMENT_STORE_BACKTEST = f"""
WITH {RAW_RECORDS}, {WINDOWS}, {ATTACKS}, {STANDARD_ALPHAS}, {EWMA_LISTS}, {FILED_RATINGS}, stored AS (
    SELECT printf('ex_ts_alp_%.2f_2000', alpha) AS experiment, target_day, victim_id, subnet
    FROM ewma_lists WHERE rank <= 2000
    UNION SELECT 'ex_ots_all', target_day, victim_id, subnet FROM linear_lists
    UNION SELECT 'ex_outside', target_day, victim_id, subnet FROM filed_ratings
), experiments AS (
    SELECT printf('ex_ts_alp_%.2f_2000', alpha) AS experiment FROM alphas UNION VALUES ('ex_ots_all'), ('ex_outside')
)
SELECT experiment, target_day, true_attacks, true_subnet_attacks, count(subnet) AS predictions, {HIT_COUNT}
FROM (FROM experiments, volumes) LEFT JOIN stored USING (experiment, target_day)
LEFT JOIN truth USING (target_day, victim_id, subnet)
GROUP BY experiment, target_day, true_attacks, true_subnet_attacks"""

SAME_DAY_SHARING_BACKTEST = f"""
WITH {TYPED_RECORDS}, {WINDOWS}, {ATTACKS}, reports AS (
    SELECT day_idx AS target_day, * FROM records WHERE CAST(seen_at AS DATE) = DATE '2024-02-24' + day_idx
), timed AS (
    SELECT attacks.*, min(seen_at) AS attacked_at
    FROM attacks LEFT JOIN reports USING (target_day, victim_id, attacker_ip, log_date) GROUP BY ALL
), outcomes AS (
    SELECT target_day, coalesce(rank <= 2000, false) AS listed,
           (SELECT count(DISTINCT r.victim_id) FROM reports r WHERE r.target_day = t.target_day
            AND r.subnet = t.subnet AND r.victim_id <> t.victim_id AND r.seen_at < t.attacked_at) AS warnings
    FROM timed t LEFT JOIN linear_lists USING (target_day, victim_id, subnet)
), reach AS (SELECT target_day, subnet, count(DISTINCT victim_id) AS victims FROM reports GROUP BY ALL)
SELECT quorum, target_day, true_attacks,
       (SELECT count(*) FROM outcomes WHERE target_day = v.target_day AND listed) AS list_hits,
       (SELECT count(*) FROM outcomes WHERE target_day = v.target_day AND NOT listed AND warnings >= quorum)
           AS added_hits,
       (SELECT count(*) FROM reach WHERE target_day = v.target_day AND victims >= quorum) AS shared_subnets
FROM volumes v, (VALUES (1), (3), (10)) AS quorums(quorum)"""

EXPERIMENT_SIGNIFICANCE = f"""
WITH {TYPED_RECORDS}, {ATTACKS}, {ENTRIES}, hits AS (
    SELECT experiment, target_day, victim_id, {HIT_COUNT}
    FROM entries LEFT JOIN truth USING (target_day, victim_id, subnet) GROUP BY ALL
), differences AS (
    SELECT a.experiment AS experiment_a, b.experiment AS experiment_b, victim_id, sum(a.hit_count - b.hit_count) AS d
    FROM hits a JOIN hits b USING (target_day, victim_id) WHERE a.experiment < b.experiment GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_a, experiment_b, d = 0 ORDER BY abs(d)) AS place
    FROM differences
), signed AS (SELECT *, sign(d) * avg(place) OVER (PARTITION BY experiment_a, experiment_b, abs(d)) AS r FROM numbered)
SELECT experiment_a, experiment_b, count(*) AS victims, count(*) FILTER (d > 0) AS wins,
       count(*) FILTER (d < 0) AS losses, count(*) FILTER (d = 0) AS ties, avg(d) AS mean_difference,
       sum(r) / nullif(sqrt(sum(r * r)), 0) AS z
FROM signed GROUP BY experiment_a, experiment_b"""

RANKING_QUALITY = f"""
WITH {TYPED_RECORDS}, {ATTACKS}, {ENTRIES}, attacked AS (
    SELECT target_day, victim_id, count(*) AS n FROM truth GROUP BY ALL
), judged AS (
    SELECT *, CAST(blocked IS NOT NULL AS INT) AS hit,
           count(blocked) OVER (PARTITION BY experiment, target_day, victim_id ORDER BY rank) AS j
    FROM ranked_entries JOIN attacked USING (target_day, victim_id)
    LEFT JOIN truth USING (target_day, victim_id, subnet)
), measured AS (
    SELECT experiment, target_day, max(hit / rank) AS rr, sum(hit * j / rank) / n AS ap,
           sum(hit / log2(rank + 1)) / list_sum([1 / log2(i + 1) FOR i IN range(1, n + 1)]) AS gain
    FROM judged GROUP BY experiment, target_day, victim_id, n
)
SELECT experiment, target_day, count(rr) AS cases, avg(rr) AS mrr, avg(ap) AS mean_ap, avg(gain) AS ndcg
FROM (FROM experiments, target_days) LEFT JOIN measured USING (experiment, target_day) GROUP BY ALL"""
