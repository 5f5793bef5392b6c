"""The physical plan of a DataFrame as text, from ``DataFrame.explain``."""

import contextlib
import io


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
