"""Text helpers that Spark SQL lacks: Unicode NFKC folding and run splitting.

Both are small Arrow-batched UDFs; the word generation, dictionary
matching and counting that follow are Spark operators.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers with each task by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Han characters are the CJK Unified Ideographs block U+4E00-U+9FFF; other
# word characters are ASCII lower-case letters and digits.
HAN_RUN = "[一-鿿]+"
WORD_RUN = "[a-z0-9]+"
_RUNS = re.compile(f"({HAN_RUN})|({WORD_RUN})")


def _fold(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFKC", s).lower()


@F.pandas_udf(T.StringType())
def nfkc_lower(texts: pd.Series) -> pd.Series:
    """NFKC normal form, then lower case."""
    return texts.map(_fold, na_action="ignore")


_RUN = pa.struct([("start", pa.int32()), ("run", pa.string()), ("han", pa.bool_())])


@F.arrow_udf(T.ArrayType(T.StructType().add("start", "integer").add("run", "string").add("han", "boolean")))
def _runs(texts: pa.Array) -> pa.Array:
    ends, starts, runs, han = [0], [], [], []
    for text in texts.to_pylist():
        for m in _RUNS.finditer(_fold(text) or ""):
            starts.append(m.start())
            runs.append(m.group())
            han.append(m.lastindex == 1)
        ends.append(len(runs))
    found = pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(runs, pa.string()), pa.array(han, pa.bool_())], fields=list(_RUN))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)


def word_runs(text: Column) -> Column:
    """array<struct<start, run, han>> of the Han and [a-z0-9] runs of the folded text.

    ``start`` is the run's code-point offset in the NFKC, lower-cased text.
    """
    return _runs(text)
