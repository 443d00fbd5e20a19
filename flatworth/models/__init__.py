"""Price model training, tuning, evaluation, persistence and scoring."""
