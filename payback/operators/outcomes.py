"""Break-even and final lead of many variants of a comparison, without a row for every month.

The months of a comparison are worked through as arrays, with the same amounts and rounding as the monthly grid of
:mod:`payback.operators.model`. One row per variant goes in and one comes out, so nothing is sorted or spilled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payback.functions.series import TERMS, Known, calendar, monthly_leads, slices, terms_of
from payback.operators import model


def smallest_paying_index(
    inputs: DataFrame, periods: DataFrame, names: Sequence[str], vary: Callable[[dict[str, Known], np.ndarray], dict[str, Known]], size: int
) -> DataFrame:
    """Per comparison, the smallest ``index`` below ``size`` whose variant breaks even; null if none does.

    ``names`` are the columns of ``inputs`` that ``vary(values, index)`` needs to make the :data:`TERMS` of each
    comparison's variant. Breaking even must not depend on the index in any other way than from some index on. Each
    comparison's bracket is halved where its row lies, so the rows are read once and never joined.
    """
    months = calendar(periods)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = terms_of(batch, names)
            fails, pays = np.full(batch.num_rows, -1), np.full(batch.num_rows, size)
            while len(rows := np.nonzero(pays - fails > 1)[0]):
                middle = (fails[rows] + pays[rows] + 1) // 2
                leads, known = monthly_leads(vary({k: (v[rows], given[rows]) for k, (v, given) in values.items()}, middle), months)
                ahead = (known & (leads > 0)).any(axis=1)
                pays[rows[ahead]], fails[rows[~ahead]] = middle[ahead], middle[~ahead]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pays.astype(np.int32), mask=pays == size)], ["comparison_id", "index"])

    return inputs.select("comparison_id", *names).mapInArrow(search, "comparison_id bigint, index int")


def outcomes(inputs: DataFrame, periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Break-even month and lead, and the final lead, one row per row of ``inputs``.

    The same as :func:`payback.operators.reports.per_comparison_outcome` of the monthly grid, if ``keys`` are unique.
    Those of the :data:`TERMS` that ``inputs`` has already are not worked out again.
    """
    months = calendar(periods)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches) if len(months) else ():
            leads, known = monthly_leads(terms_of(batch), months)
            ahead = known & (leads > 0)
            first, never = ahead.argmax(axis=1), ~ahead.any(axis=1)
            found = [
                pa.array(months[first].astype(np.int32), mask=never),
                pa.array(leads[np.arange(len(leads)), first], mask=never),
                pa.array(leads[:, -1], mask=~known[:, -1]),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], *found], [*keys, "month", "lead", "final"])

    missing = {name: term for name, term in (model.monthly_charges() | model.monthly_terms()).items() if name not in inputs.columns}
    rows = inputs.withColumns(missing).select(*keys, *TERMS)
    schema = rows.select(*keys).schema.add("month", T.IntegerType()).add("lead", T.LongType()).add("final", T.LongType())
    return rows.mapInArrow(judge, schema).select(
        *keys,
        F.col("month").alias("break_even_month"),
        model.from_units(F.col("lead"), 2).alias("break_even_advantage"),
        model.from_units(F.col("final"), 2).alias("final_advantage"),
    )
