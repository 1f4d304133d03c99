"""Text-corpus preparation: de-duplication, filtering, mixing, tokenising and archive conversion.

Every operator takes and returns DataFrames; ``reports`` applies them to whole
tables. Nothing else in the library imports this subpackage.
"""
