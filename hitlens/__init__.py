"""hitlens: anomaly analytics for web-traffic logs on Apache Spark.

The package finds traffic spikes and matches them to a broadcast schedule,
scores time buckets with a distributed isolation forest, uncovers bots that do
not declare themselves, profiles night and hourly traffic, finds breaks in
session page counters, measures device use within sessions and reports hits
that lack a content id.

Layout:

* ``hitlens.sources``   -- readers for the two daily-file layouts of the log,
  the programme schedule, and CSV report writers.
* ``hitlens.functions`` -- column expressions shared by the operators
  (bot rules, time parts, agent matching).
* ``hitlens.operators`` -- ``DataFrame -> DataFrame`` building blocks that
  chain with ``DataFrame.transform``.
* ``hitlens.plans``     -- named jobs that read the log tables of a folder
  and return one result ``DataFrame`` each.
* ``hitlens.streaming`` -- Structured Streaming versions of the jobs that
  must keep up with files as they land.
"""

from hitlens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
