"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the stored
tables. Operators read only the columns named in their arguments, so further columns, whatever
their names, are ignored unless an operator says otherwise.
"""

from pyspark.sql import DataFrame


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
