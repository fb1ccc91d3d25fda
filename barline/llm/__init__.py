"""Spark jobs that prepare text corpora for language-model training.

Each module holds one operator (tokens files, packing, duplicate removal, classification,
licence and benchmark scans, fingerprints) and a thin ``run_*`` job over a folder of tables.
Every operator reads ``doc_id`` and ``text`` by name and ignores other columns.
"""
