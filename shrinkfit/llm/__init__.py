"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Document operators read the columns `doc_id` (an integer) and `text`. Unless documented otherwise, an operator returns
each input row once, with its result columns added. An input column with the same name as a result column is replaced;
all others are preserved, regardless of name. An empty input produces an empty result.

Tasks process texts in batches of a few megabytes. A longer text gets its own batch and is never truncated, so a Python
worker needs memory proportional to the longest text, a few tens of times its size.
"""
