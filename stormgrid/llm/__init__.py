"""Text corpus preparation for language model training. See the README in this folder.

Nothing else in the library imports this package. Its operators read only the columns they specify,
so additional columns may have any name. Null text is treated as an empty string.
"""
