"""Reports and audits: DataFrame transformations that do not write to the warehouse.

Strings are compared exactly, without trimming or case folding, and nulls form their own group.
"""
