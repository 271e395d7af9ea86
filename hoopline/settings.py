"""Default settings shared by the jobs."""

# Time zone used to determine game dates.
LOCAL_ZONE = "America/New_York"

# Schedule statuses that make a game eligible for loading and forecasting, respectively.
FINISHED = "Finished"
SCHEDULED = "Scheduled"

# Name of the load_cursors row that tracks the game load's progress.
CURSOR_NAME = "LastDateCheck"

# The UTC hour at which the daily run starts.
RUN_HOUR = 18

# The bookmaker whose moneylines are stored with each forecast.
BOOKMAKER = "FanDuel"

# Maps odds feed team names to schedule feed names where they differ.
TEAM_ALIASES = {"Los Angeles Clippers": "LA Clippers"}

# Report lookback windows.
FORM_GAMES = 5
SHORT_TREND_GAMES = 3
LONG_TREND_GAMES = 10
TREND_MONTHS = 3
SCORECARD_GAMES = 100
LATEST_MATCHUPS = 1000

# Model training.
SEED = 42
TEST_FRACTION = 0.2
NUM_TREES = 100
