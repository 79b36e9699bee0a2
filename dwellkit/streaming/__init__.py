"""Structured Streaming jobs: feed lines, sightings, window statistics and
visit messages in; window statistics, visits and live counts out."""
