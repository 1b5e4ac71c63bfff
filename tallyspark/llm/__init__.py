"""Jobs that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a ready-to-run query over a
folder of Parquet tables. Nothing else in the library depends on this package.
"""
