"""Readers for stored tables, message streams and document stores."""
