"""DataFrame-to-DataFrame operators.

- ``features``, ``snapshot``: per-user features and the labelled snapshot.
- ``quality``: row counts, constraint and date audits, the label preview.
- ``ranking``: exact positions in a global order without single-task windows.
- ``metrics``, ``split``: AUC (exact and down-sampled), log loss, the stratified split.
- ``impute``, ``model``, ``training``: imputers, the feature pipeline, boosted trees.
- ``report``, ``report_document``, ``cohorts``: report sections and retention breakdowns.
- ``online``, ``serving``, ``keys``: the key-value store, request scoring, key narrowing.
- ``predictions``, ``history``: prediction, feedback, monitoring and snapshot logs.
- ``approx``: sketch-based distinct counts.
"""
