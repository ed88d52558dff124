"""Training, persistence and scoring for the three classifiers."""
