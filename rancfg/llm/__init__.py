"""Preparing text corpora for language-model training: deduplication,
filtering, scanning, extraction, archives and mixing, as Spark jobs."""
