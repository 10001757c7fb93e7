"""DuckDB SQL fragments shared by the SQL statements that check several plans."""

from feedyard.functions.times import ISO_TIME


def ts(c: str) -> str:
    """Wall-clock time of a valid feed time text, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({c}, '{ISO_TIME}') "
        f"THEN try_cast(regexp_extract({c}, '{ISO_TIME}', 1) AS TIMESTAMP) END)"
    )


def micros(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def corridor(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({c}, '^\\[([^\\]]*)\\]') "
        f"THEN trim(regexp_extract({c}, '^\\[([^\\]]*)\\]', 1)) END)"
    )


def area(c: str) -> str:
    pat = "(?s)^.*\\(([^()]*)\\)[^()]*$"
    return f"(CASE WHEN regexp_matches({c}, '{pat}') THEN trim(regexp_extract({c}, '{pat}', 1)) END)"


DEC = "^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$"


def pos_parts(point: str) -> str:
    """Array of the comma-split parts of a point with brackets trimmed at both ends."""
    return f"string_split(trim({point}, '[]'), ',')"


def position_ok(point: str) -> str:
    p = pos_parts(point)
    return (
        f"(len({p}) = 2 AND regexp_matches({p}[1], '{DEC}') AND regexp_matches({p}[2], '{DEC}') "
        f"AND abs(try_cast(trim({p}[1]) AS DOUBLE)) <= 180 AND abs(try_cast(trim({p}[2]) AS DOUBLE)) <= 90)"
    )


def stamp(c: str) -> str:
    """Poll time of the yyyyMMdd_HHmmss stamp in a file name."""
    return f"strptime(regexp_extract({c}, '(\\d{{8}}_\\d{{6}})\\D*$', 1), '%Y%m%d_%H%M%S')"


ROAD = "id, category, severity, location, comments, startDateTime, endDateTime, lastModDateTime, point"
ROAD_VALUES = "category, severity, location, comments, startDateTime, endDateTime, lastModDateTime, point"


def row_json(cols: str) -> str:
    return "to_json(struct_pack(" + ", ".join(f"{c.strip()} := {c.strip()}" for c in cols.split(",")) + "))"


# Stamped road records, unambiguous sightings and the ordered file list.
SIGHTINGS_CTE = f"""
r AS (SELECT *, {stamp('source_file')} AS snapshot_ts FROM road_records),
s0 AS (SELECT DISTINCT source_file, snapshot_ts, {ROAD} FROM r WHERE id IS NOT NULL),
s AS (SELECT * FROM s0 WHERE (source_file, id) IN
        (SELECT source_file, id FROM s0 GROUP BY 1, 2 HAVING count(*) = 1)),
f AS (SELECT source_file, snapshot_ts,
             row_number() OVER (ORDER BY snapshot_ts, source_file) AS file_no
      FROM (SELECT DISTINCT source_file, snapshot_ts FROM r))
"""

STRICT = "^\\[\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*,\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*\\]\\z"


def strict_point_bad(p: str) -> str:
    inner = f"string_split(substr({p}, 2, length({p}) - 2), ',')"
    return (
        f"({p} IS NOT NULL AND NOT coalesce(regexp_matches({p}, '{STRICT}') "
        f"AND abs(try_cast(trim({inner}[1]) AS DOUBLE)) <= 180 AND abs(try_cast(trim({inner}[2]) AS DOUBLE)) <= 90, false))"
    )
