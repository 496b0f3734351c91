"""Structured Streaming jobs over landed JSON-lines files.

Two stages, each one streaming query with its own checkpoint:

1. :func:`~clickflow.streaming.landing.start_landing` reads landed line
   records as a file stream, keeps each path's first delivery with a timestamp of
   state for each block of lines (``applyInPandasWithState``), parses every line and appends it,
   accepted or with its reject reason, to the landed-lines table through
   Spark's exactly-once file sink.
2. The jobs of :mod:`clickflow.streaming.jobs` read that table as a stream
   (only committed files) and maintain their outputs: hourly click
   rates, running class counts, first arrivals per impression id,
   scores, and unseen-publisher rates.

Restarting any query resumes from its checkpoint; no line is lost or counted
twice.
"""
