"""Preparation of language-model training data: filtering, deduplication,
mixing, formatting, tokenizing and search, each as a Spark job.

Every operator takes a DataFrame and names only the columns it reads, so
further columns of its input never matter. The operators keep intermediate
tables in the shared folder that ``spark.checkpoint.dir`` names.
"""
