"""Models that impute missing feed values and forecast stockouts, each evaluated on a holdout set."""
