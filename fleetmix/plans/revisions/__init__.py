"""Corrections to the fuel source.

A revision upserts or deletes the count for one key: year, state, municipality and raw label. The
latest `revised_at` wins, with ties broken by the highest `revision_id`, regardless of arrival order.
"""
