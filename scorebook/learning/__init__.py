"""Machine learning jobs: player similarity, playing-style archetypes and forecasts backtested on the latest season."""
