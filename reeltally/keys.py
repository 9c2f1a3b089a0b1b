"""Grouping and join keys for each grain. All games are processed in a single query plan."""

GAME_KEY = "game_id"
PLAYER_KEYS = ["game_id", "player_id"]
PLAYER_DAY_KEYS = ["game_id", "player_id", "date"]
GAME_DAY_KEYS = ["game_id", "date"]
DOMAIN_DAY_KEYS = ["date", "game_id", "domain"]
COHORT_KEYS = ["game_id", "cohort_day"]
COHORT_CELL_KEYS = ["game_id", "cohort_day", "day_index"]

# Player keys for sort-based operations: windows, joins and collect aggregates. Spark sorts on the
# first key and compares full rows only on ties, and a leading game_id would almost always tie.
BY_PLAYER = ["player_id", "game_id"]
BY_PLAYER_DAY = ["player_id", "game_id", "date"]
