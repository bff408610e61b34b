"""DataFrame transformations: the reports and their shared building blocks.

Building blocks live in ``operators.generic`` and contain no search-specific logic. Operators are lazy unless
their docstring says that they materialize an intermediate table. All assume the data may be heavily skewed
towards a single user, session, query text, domain or day.
"""
