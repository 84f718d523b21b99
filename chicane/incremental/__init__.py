"""Incremental loads that apply new seasons and result revisions without a full reload."""
