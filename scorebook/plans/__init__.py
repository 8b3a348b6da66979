"""Build orchestration: which models are published, in what order and where."""
