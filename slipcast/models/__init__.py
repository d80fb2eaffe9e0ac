"""Tree ensembles on sparse feature rows: training, tuning, scoring and persistence."""
