import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
