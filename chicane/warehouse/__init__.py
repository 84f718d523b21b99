"""Definitions, loaders, checks and joins for a star schema with five dimensions and two fact tables."""
