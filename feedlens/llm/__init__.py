"""Preparing text for language-model training: filtering, deduplication, decontamination, mixing and search.

Every operator takes DataFrames and returns a lazy DataFrame; the ready-made
jobs over a folder of tables are in ``feedlens.llm.jobs``. Nothing else in
the library depends on this subpackage.
"""
