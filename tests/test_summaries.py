"""How much a task of the approximate rankings holds."""

import pandas as pd

from eventscope.operators.heavy_hitters import _summarise


def test_summaries_are_passed_on_before_a_task_has_read_all_its_rows():
    taken = []

    def batches():
        for i in range(20):
            taken.append(i)
            yield pd.DataFrame({"t": range(i * 100, i * 100 + 100), "key": range(100)})

    out = _summarise(999, 60, 5, buffer_rows=3000)(batches())
    first = next(out)
    assert len(taken) < 20
    assert first["cnt"].sum() + sum(part["cnt"].sum() for part in out) == 20 * 100 * 12
