"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame and returns one row per input row, with its output columns added.
Input columns are preserved unless an output column has the same name and overwrites them. Null
text is treated as an empty string, and empty input produces an empty result with the same schema.

Ids are integers and may be null or duplicated, since rows are keyed on both id and text.
Most operators scan their input more than once, so it should be materialised or cheap to recompute.
Operators that take a `Scratch` store intermediate results there, so it must outlive their output.
"""
