import math

import duckdb

TABLES = ["api_pages", "precip_raw", "station_missing_metrics", "job_watermarks",
          "table_snapshots", "snapshot_files", "storage_files", "live_readings"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
