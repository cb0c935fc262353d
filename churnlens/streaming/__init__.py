"""Structured Streaming jobs over arriving logs, predictions, feedback and requests.

Aggregating streams keep no unbounded state and drop no late rows: each
micro-batch is reduced to mergeable partial aggregates and written under its
own batch id (a rerun of a batch after a failure overwrites the same folder),
and readers merge the partials. Row-level streams use the exactly-once file
sink. Every query keeps its progress in a checkpoint and resumes from it.
"""
