"""Reference SQL by query name, gathered from the operator modules.

Each statement runs in DuckDB over the tables registered as views under
their names, and states independently what the query returns.
"""

from __future__ import annotations

from .operators import audit, people, records, serving
from .sources import csv_landing, links

ORACLE_SQL = {
    "count_records": records.COUNT_RECORDS_SQL,
    "yearly_summary": records.YEARLY_SUMMARY_SQL,
    "listed_years": records.LISTED_YEARS_SQL,
    "employer_year_summary": records.EMPLOYER_YEAR_SUMMARY_SQL,
    "summary_lines": records.SUMMARY_LINES_SQL,
    "chart_years": records.CHART_YEARS_SQL,
    "overview": records.OVERVIEW_SQL,
    "top_salaries": records.TOP_SALARIES_SQL,
    "top_salaries_by_year": records.TOP_SALARIES_BY_YEAR_SQL,
    "top_earners": records.TOP_EARNERS_SQL,
    "find_employers": records.FIND_EMPLOYERS_SQL,
    "salary_bands_by_year": records.SALARY_BANDS_BY_YEAR_SQL,
    "yearly_peak": people.YEARLY_PEAK_SQL,
    "salary_changes": people.SALARY_CHANGES_SQL,
    "person_history": people.PERSON_HISTORY_SQL,
    "search_by_name": people.SEARCH_BY_NAME_SQL,
    "first_source": audit.FIRST_SOURCE_SQL,
    "source_overlap": audit.SOURCE_OVERLAP_SQL,
    "sync_ledger_report": audit.SYNC_LEDGER_REPORT_SQL,
    "failing_sources": audit.FAILING_SOURCES_SQL,
    "people_ordered": serving.PEOPLE_ORDERED_SQL,
    "people_strings": serving.PEOPLE_STRINGS_SQL,
    "people_index": serving.PEOPLE_INDEX_SQL,
    "resource_ids_from_urls": links.RESOURCE_IDS_FROM_URLS_SQL,
    "stale_sources": audit.STALE_SOURCES_SQL,
    "constraint_audit": audit.CONSTRAINT_AUDIT_SQL,
    "correction_suspects": people.CORRECTION_SUSPECTS_SQL,
    "employer_turnover": people.EMPLOYER_TURNOVER_SQL,
    "payroll_growth": people.PAYROLL_GROWTH_SQL,
    "search_suggestions": people.SEARCH_SUGGESTIONS_SQL,
    "name_candidates": people.NAME_CANDIDATES_SQL,
    "search_people": people.SEARCH_PEOPLE_SQL,
    "search_hit_rate": people.SEARCH_HIT_RATE_SQL,
    "csv_header_map": csv_landing.CSV_HEADER_MAP_SQL,
    "csv_file_checks": csv_landing.CSV_FILE_CHECKS_SQL,
}
