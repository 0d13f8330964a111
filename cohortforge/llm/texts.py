"""Python work on whole batches of rows, added to them as one struct column.

The operators of this package that need Python run it through
`with_results`: Spark deals out the rows, a function gets the Arrow arrays of
the columns it names, and its output arrays become the fields of one struct
column.  The other columns pass through untouched, so extra columns of the
input, whatever their names, neither disturb an operator nor get lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_results(
    df: DataFrame,
    inputs: Sequence[str],
    start: Callable[[], Callable[..., list]],
    fields: str,
    name: str,
    keep: Sequence[str] | None = None,
    rows_at_once: int = 10_000,
) -> DataFrame:
    """`df` with a struct column `name` of `fields` (a DDL string).

    `start` runs once per task and returns the function that turns the Arrow
    arrays of `inputs` into one array or list per field.  `keep` names the
    columns that stay (all by default); columns used only as input are not
    sent back from Python.  `start`'s function gets at most `rows_at_once` rows.
    """
    keep = list(df.columns if keep is None else keep)
    sent = keep + [c for c in inputs if c not in keep]
    places = [sent.index(c) for c in inputs]
    rows = df.select(*[df[c] for c in sent])
    struct = T._parse_datatype_string(fields)
    schema = T.StructType([*rows.schema.fields[: len(keep)], T.StructField(name, struct)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in struct.fields]
        function = start()
        parts = (b.slice(at, rows_at_once) for b in batches for at in range(0, b.num_rows, rows_at_once))
        for batch in parts:
            made = function(*[batch.column(i) for i in places])
            arrays = [a if isinstance(a, pa.Array) else pa.array(a, k) for a, k in zip(made, kinds)]
            result = pa.StructArray.from_arrays(arrays, names=struct.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], result], names=[*keep, name])

    return rows.mapInArrow(run, schema)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text counts as empty."""
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def strings(texts: pa.Array) -> list[str]:
    """The texts as strings; a null text counts as empty."""
    return [x or "" for x in texts.to_pylist()]
