"""Key columns used for joins and aggregations."""

PAIR_KEYS = ("victim_id", "subnet")
LIST_KEYS = ("target_day", "victim_id")
ENTRY_KEYS = ("target_day", "victim_id", "subnet")
SIGHTING_KEYS = ("day_idx", "victim_id", "subnet", "log_date")
ATTACK_KEYS = ("day_idx", "victim_id", "attacker_ip", "log_date")
DAY_KEYS = ("target_day",)

VICTIM, SUBNET = PAIR_KEYS
OTHER_SIDE = {VICTIM: SUBNET, SUBNET: VICTIM}
