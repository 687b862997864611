"""Loader log analysis: daily warnings, run summaries, missed runs, errors and message templates."""
