"""Poll time from a landed file name.

Landed files are named ``<prefix><yyyyMMdd_HHmmss>.jsonl``.  Names do not sort
by time (two prefixes share a folder), so order always uses the parsed stamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.functions._cols import as_col

# The last yyyyMMdd_HHmmss stamp of a file name, before its extension.
STAMP = r"(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\D*$"


def snapshot_ts(source_file) -> Column:
    """Wall-clock poll time of the stamp in a file name (``timestamp_ntz``)."""
    f = as_col(source_file)
    g = [F.regexp_extract(f, STAMP, i) for i in range(1, 7)]
    text = F.concat(g[0], F.lit("-"), g[1], F.lit("-"), g[2], F.lit(" "),
                    g[3], F.lit(":"), g[4], F.lit(":"), g[5])
    return F.when(f.rlike(STAMP), text.try_cast("timestamp_ntz"))
