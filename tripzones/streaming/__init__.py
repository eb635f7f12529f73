"""Structured Streaming versions of cleaning, ingest, de-duplication and the reports.

Sources are file streams over a table folder; each job keeps its progress in
a checkpoint folder and writes through ``foreachBatch`` keyed by the batch id,
so a batch re-run after a crash replaces its own output (exactly once).
Aggregations keep no watermark -- a late row always updates the group of its
own pickup time -- and their group keys are bounded (dates, hours, weekdays,
zones, routes), so state stays small however many rows arrive.
"""
