"""DataFrame -> DataFrame building blocks of the leaderboard jobs."""
