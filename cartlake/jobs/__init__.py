"""Batch jobs. Each takes `(spark, data_dir)` and keyword options, and returns its result as a DataFrame.

A job with an `output_dir` option commits tables there before it returns; see `cartlake.sources.shop.Shop`.
"""
