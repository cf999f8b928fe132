"""Named jobs over the log tables of a folder.

Every job takes ``(spark, folder)``, where the folder holds ``hits.parquet``
(current layout), ``hits_legacy.parquet`` (older layout) and
``tv_schedule.parquet``. Each job returns one ``DataFrame``. Jobs that fit
the isolation forest or write an intermediate table below the checkpoint
folder do that work when called; everything else stays lazy until an
action. Only bounded results (forest nodes, a row count) reach the driver. The
jobs of ``plans.reports`` read
both layouts of the whole log and can also write their CSV reports.
"""
