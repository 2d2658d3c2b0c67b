"""Structured Streaming jobs: continuous export ingest and offer merge,
running state rent extremes, word frequencies, villa alerts and postal-code
house counts.  Every job checkpoints its progress, so a restart resumes
where it stopped, and writes each micro-batch idempotently, so a replayed
batch neither loses nor repeats rows."""
