"""Running streams: bounded catch-up runs, per-batch sinks and stateful counts."""
