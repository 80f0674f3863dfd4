"""Training-data operators: language ID, line and passage de-duplication, near-duplicates,
fingerprints, source mixing, sharding, packing, language-model scoring and vector search.

Every operator takes and returns DataFrames and works on tables of any size; ``jobs`` holds
the ready-made jobs over a folder of tables.
"""
