"""Structured Streaming jobs: topic records in, windowed and running aggregates out.

Every job accepts a streaming DataFrame; the same transformations also run on a batch
DataFrame. Sinks are written per micro-batch keyed by batch id, so a restarted query
that replays a batch overwrites that batch's output instead of adding to it.
"""
