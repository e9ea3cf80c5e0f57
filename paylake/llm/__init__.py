"""Preparing text for language-model training: filters, deduplication, scoring, mixing.

Every operator takes a DataFrame with at least the columns it names and uses
no other column, so extra columns of any name do no harm.
"""
