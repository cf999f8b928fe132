"""``DataFrame -> DataFrame`` operators, one module per analysis.

* ``prepare``      -- time parts, bot flags, device flags, deduplication.
* ``bots``         -- per-address request counts and undeclared-bot flags.
* ``activity``     -- overview, daily, hourly and night profiles, heavy hitters.
* ``spikes``       -- page views per minute, local maxima, schedule matching.
* ``outliers``     -- 5-minute bucket features and summaries of flagged buckets.
* ``iforest``      -- a distributed isolation forest.
* ``sequences``    -- ordered steps within groups, page-counter breaks, lateness.
* ``devices``      -- device conflicts and multi-device sessions.
* ``completeness`` -- hits lacking a content id.
* ``quality``      -- per-address, per-session and per-day anomaly profiles.
"""
