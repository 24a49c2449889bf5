"""End-to-end jobs: preparing training and holdout tables, exports, model runs and rankings."""
