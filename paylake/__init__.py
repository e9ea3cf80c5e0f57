"""paylake: a Spark pipeline for public-sector salary disclosures.

Raw yearly lists arrive as CSV files with drifting header labels and as paged
JSON datastore responses.  The pipeline validates rows with exact integer
money, merges them by content into one record table with provenance and a run
ledger, and answers the analytical questions (yearly totals, top salaries,
title groups, name search, careers) as DataFrame operators.

Sub-packages:

* ``functions``  Column -> Column building blocks (text, money, identity).
* ``sources``    landed CSV files, datastore pages and HTML link discovery.
* ``operators``  DataFrame -> DataFrame steps: validation, merge, queries.
* ``plans``      whole jobs that read, merge and write several tables.
* ``streaming``  the same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
