"""Jobs that prepare a text corpus for training language models.

Each module holds one operator over ``documents`` or ``pages``: a general function
on DataFrames, and a job of ``(spark, data_dir)`` that applies it to a whole table.
"""
