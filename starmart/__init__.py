"""starmart: a dimensional sales warehouse built on Spark DataFrames.

It stages operational sales tables, upserts them into a star schema of dimensions
and facts with key and integrity checks, derives line profit in exact decimals,
loads new sales incrementally in batch or as a stream, and serves yearly sales and
target reports by country and market segment.
"""

__version__ = "0.1.0"
