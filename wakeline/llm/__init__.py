"""Text corpus preparation for language-model training: filtering, scanning, deduplication and packing.

Operators that score or classify rows read only their specified columns and return the row ID with their results.
Operators that filter or transform rows return all input columns. In both cases, additional input columns
may have any name. Nothing else in the library depends on this package.
"""
