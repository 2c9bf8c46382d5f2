"""pricefold: Spark jobs for the price files that grocery chains publish.

The library reads pipe-delimited price and store files (or a table holding
their lines), validates them, appends unseen products, stores and price
observations to target tables, keeps the raw feed history, and settles each
product's name, manufacturer and country on the value the history supports
most. Around that core it offers price analytics, audits, sketches and
streaming variants, all written as DataFrame plans that Spark optimizes.
"""

__version__ = "0.1.0"
