"""Send the text columns of a table through a shuffle as one column.

A row of many short texts is mostly places and sizes, which hardly compress; one
long text takes about a third less.  Any text comes back as it was, NULL too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands between two texts.
BETWEEN = "\x1f"
#: Begins a sign of two characters, for itself, for BETWEEN and for NULL.
SIGN = "\x1e"


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]


def _replaced(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def joined(df: DataFrame) -> DataFrame:
    """``df`` with the column ``texts`` in place of its text columns."""
    names = _texts(df.schema)
    written = [_replaced(_replaced(F.col(c), SIGN, f"{SIGN}0"), BETWEEN, f"{SIGN}1") for c in names]
    texts = F.concat_ws(BETWEEN, *[F.coalesce(c, F.lit(f"{SIGN}2")) for c in written])
    return df.select(*[c for c in df.columns if c not in names], texts.alias("texts"))


def parted(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The text columns of ``schema`` again in place of ``texts``."""
    found = {}
    for k, name in enumerate(_texts(schema), 1):
        text = F.split_part("texts", F.lit(BETWEEN), F.lit(k))
        read = _replaced(_replaced(text, f"{SIGN}1", BETWEEN), f"{SIGN}0", SIGN)
        found[name] = F.when(text != f"{SIGN}2", read)
    return df.select(*[c for c in df.columns if c != "texts"], *[c.alias(name) for name, c in found.items()])
