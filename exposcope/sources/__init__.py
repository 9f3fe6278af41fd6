"""Readers and writers: input tables, scan reports, reputation responses, the history store, CSV export."""
