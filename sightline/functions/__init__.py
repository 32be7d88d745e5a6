"""Column expressions used by the cleaning and mart jobs.

Every function returns a native ``Column``, so it runs inside whole-stage
code generation with no Python in the data path.
"""
