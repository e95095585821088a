"""Training-data operators: language, chat, secrets, deduplication, search, tokens, packing.

Each module holds one operator over DataFrames and the job that applies it to a folder of
parquet tables. Nothing else in the library imports this package.
"""
