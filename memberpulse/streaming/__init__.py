"""Incremental versions of the fact build and activity counts over streamed feeds."""
