"""Spark jobs that turn booking-system exports into clean, keyed tables.

Raw inputs (CSV exports scanned into cells, lead sheets, fetched HTTP bodies,
admin pages and run events) are normalised, mapped by a profile, given stable
ids, deduplicated last-row-wins and merged into keyed tables with audit
timestamps.  Every step is a DataFrame transformation, so Catalyst plans the
whole load and the work spreads over the cluster.

Subpackages:

* ``functions``  Column expressions (text, dates, amounts, ids, JSON).
* ``sources``    Readers that turn raw inputs into record frames.
* ``operators``  Table operators: headers, mappers, dedupe, merge, conform.
* ``plans``      Whole jobs and reports built from the operators.
* ``streaming``  Structured Streaming versions of the loads.
"""

from exportsync.session import get_session, run_folder

__all__ = ["get_session", "run_folder"]
