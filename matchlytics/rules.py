"""Constants for the game, its web API and the published rankings."""

# Game: ranked queue ID, team composition, positions (codes 1 to 5, in this order) and sentinel values.
RANKED_QUEUE = 420
TEAM_SIZE = 5
MATCH_SIZE = 10
TEAM_IDS = (100, 200)
POSITIONS = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")
NO_BAN = -1
BOT_PUUID = "BOT"

# Data collection: number of tracked players, match IDs requested per poll, and response handling.
COHORT_SIZE = 300
IDS_PER_POLL = 5
STATUS_OK = 200
STATUS_THROTTLED = 429
RETRY_WAIT_SECONDS = 10
# Sentinel, not an API status: marks a landed line that could not be parsed as a response.
STATUS_CORRUPT_LINE = -1

# Champion ranking: minimum games to qualify, score weights, and number of ranks published per position.
MIN_GAMES = 30
SCORE_WEIGHTS = {"scaled_win": 4, "scaled_ban": 1, "scaled_pick": 4, "scaled_kda": 1}
TOP_N = 5
