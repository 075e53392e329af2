"""DataFrame-to-DataFrame transformations.

Operators take no file paths. Those that need statistics up front, such as medians, cut points or
hot keys, eagerly run a few aggregation actions when called.
"""
