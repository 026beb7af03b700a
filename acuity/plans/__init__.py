"""The queries: feature tables, scores, cohort, text, models, checks and jobs."""
