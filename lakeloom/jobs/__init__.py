"""End-to-end jobs over the input tables. Each takes (spark, input_dir) and returns its result.

Jobs that persist data write to the given `database`, or to a new one on scratch storage by default.
"""
