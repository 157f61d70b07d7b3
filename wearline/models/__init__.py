"""Training, tuning, persistence and scoring of MLlib regressors for remaining useful life."""
